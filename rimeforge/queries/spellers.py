"""Queries on fanqie spellings and their component characters (spellers)."""

import logging

from pyspark.sql import DataFrame, SparkSession

from rimeforge.plans import clustering, prediction, spellers
from rimeforge.queries import shared_sql as sql
from rimeforge.sources.datasets import read_table, read_tables
from rimeforge.sources.scratch import scratch_path

_log = logging.getLogger(__name__)

# Defines the `uses` CTE, with one row per syllable and speller.
_USES = """
uses AS (
    SELECT * FROM (
        SELECT *, unnest(['upper', 'lower']) AS side, unnest([initial, rhyme]) AS category,
               unnest([upper_speller, lower_speller]) AS speller
        FROM syllables)
    WHERE speller IS NOT NULL)"""


def top_spellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent upper spellers per initial and lower spellers per rhyme."""
    return spellers.get_top_spellers(read_table(spark, data_dir, "syllables"))


TOP_SPELLERS_SQL = f"""
WITH {_USES}
SELECT side, category, speller,
       (row_number() OVER (
           PARTITION BY side, category ORDER BY count(*) DESC, speller))::INT AS speller_rank,
       count(*) AS n_uses, count(*) / sum(count(*)) OVER (PARTITION BY side, category) AS share
FROM uses GROUP BY side, category, speller QUALIFY speller_rank <= 5"""


def spelling_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each speller has a reading that agrees with the syllable it spells."""
    return spellers.check_spelling_agreement(
        *read_tables(spark, data_dir, "syllables", "headwords")
    )


SPELLING_AGREEMENT_SQL = f"""
WITH {sql.ENTRIES_CTE}, {_USES},
statuses AS (
    SELECT u.syllable_id, side, CASE
        WHEN count(e.headword) = 0 THEN 'unknown'
        WHEN bool_or(if(side = 'upper', e.initial = u.initial,
                        e.rhyme = u.rhyme AND e.tone = u.tone)) THEN 'agrees'
        ELSE 'differs' END AS status
    FROM uses u LEFT JOIN entries e ON e.headword = u.speller GROUP BY 1, 2)
SELECT syllable_id, coalesce(min(status) FILTER (side = 'upper'), 'none') AS upper_status,
       coalesce(min(status) FILTER (side = 'lower'), 'none') AS lower_status
FROM syllables LEFT JOIN statuses USING (syllable_id) GROUP BY syllable_id"""


def suggest_spellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the most frequent matching speller for each missing, unknown or mismatched one."""
    return spellers.suggest_spellers(
        *read_tables(spark, data_dir, "syllables", "headwords")
    )


SUGGEST_SPELLERS_SQL = f"""
WITH sides AS (
    SELECT syllable_id, unnest(['upper', 'lower']) AS side,
           unnest([initial, rhyme || tone]) AS spelled,
           unnest([upper_status, lower_status]) AS status,
           unnest([upper_speller, lower_speller]) AS speller
    FROM syllables JOIN ({SPELLING_AGREEMENT_SQL}) USING (syllable_id)),
usual AS (
    SELECT side, spelled, speller AS suggested_speller, count(*) AS n_uses
    FROM sides WHERE status = 'agrees' GROUP BY side, spelled, speller
    QUALIFY row_number() OVER (PARTITION BY side, spelled ORDER BY count(*) DESC, speller) = 1)
SELECT syllable_id, side, status, speller, suggested_speller, n_uses
FROM sides LEFT JOIN usual USING (side, spelled) WHERE status <> 'agrees'
"""


def speller_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute initial and final classes as connected components of spellers that spell each other."""
    return spellers.compute_speller_classes(
        *read_tables(spark, data_dir, "syllables", "headwords")
    )


SPELLER_CLASSES_SQL = f"""
WITH RECURSIVE {sql.ENTRIES_CTE}, {_USES},
members AS (SELECT side, speller, count(*) AS n_uses FROM uses GROUP BY ALL),
links AS (
    SELECT side, unnest([speller, onward]) AS speller, unnest([onward, speller]) AS other
    FROM (SELECT side, speller, if(side = 'upper', upper_speller, lower_speller) AS onward
          FROM members JOIN homes ON headword = speller)),
reached(side, origin, speller) AS (
    SELECT side, speller, speller FROM members
    UNION SELECT side, origin, other FROM reached JOIN links USING (side, speller)
          WHERE other > origin)
SELECT side, speller, min(origin) AS class_speller,
       count(*) OVER (PARTITION BY side, min(origin)) AS class_size, n_uses
FROM reached JOIN members USING (side, speller) GROUP BY side, speller, n_uses"""


def speller_class_by_division(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count syllables per upper speller class, pivoted on the four divisions."""
    tables = read_tables(spark, data_dir, "syllables", "headwords")
    return spellers.tabulate_speller_class_by_division(*tables)


SPELLER_CLASS_BY_DIVISION_SQL = f"""
WITH spelled AS (
    SELECT *, count(*) OVER (PARTITION BY class_speller, initial) AS n
    FROM syllables JOIN ({SPELLER_CLASSES_SQL}) ON side = 'upper' AND speller = upper_speller)
SELECT class_speller, class_size AS n_spellers,
       first(initial ORDER BY n DESC, initial) AS main_initial,
       count(*) FILTER (division_no = 1) AS d1, count(*) FILTER (division_no = 2) AS d2,
       count(*) FILTER (division_no = 3) AS d3, count(*) FILTER (division_no = 4) AS d4
FROM spelled GROUP BY ALL"""


def speller_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traverse each syllable's chain of upper spellers until it reaches a cycle or a dead end."""
    return spellers.resolve_speller_chains(
        *read_tables(spark, data_dir, "syllables", "headwords")
    )


SPELLER_CHAINS_SQL = f"""
WITH RECURSIVE {sql.ENTRIES_CTE},
successors AS (
    SELECT s.syllable_id AS node, h.syllable_id AS successor
    FROM syllables s LEFT JOIN homes h ON h.headword = s.upper_speller),
walks(trail, successor) AS (
    SELECT [node], successor FROM successors
    UNION ALL
    SELECT list_append(trail, node), s.successor
    FROM walks w JOIN successors s ON node = w.successor WHERE NOT list_contains(trail, node))
SELECT trail[1] AS syllable_id, if(successor IS NULL, 'dead_end', 'cycle') AS ending,
       coalesce(successor, trail[-1]) AS end_syllable_id,
       list_position(trail, end_syllable_id)::BIGINT - 1 AS n_steps,
       if(successor IS NULL, NULL, len(trail) - n_steps) AS cycle_length
FROM walks WHERE successor IS NULL OR list_contains(trail, successor)"""


def predict_sound_from_spelling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-fold predictions of each syllable's initial, rhyme and tone from its spelling."""
    syllables = read_table(spark, data_dir, "syllables")
    release = prediction.cross_validate(syllables, scratch_path(spark, "predictions"))
    _log.info("held-out accuracy by feature: %s", release.notes["accuracy"])
    return release.table("predictions")


PREDICT_SOUND_FROM_SPELLING_SQL = """
WITH spelled AS (
    SELECT *, ((syllable_id % 5 + 5) % 5)::INT AS fold FROM syllables
    WHERE upper_speller IS NOT NULL AND lower_speller IS NOT NULL),
cells AS (
    SELECT syllable_id, fold, unnest(['initial', 'rhyme', 'tone']) AS feature,
           unnest([upper_speller, lower_speller, lower_speller]) AS speller,
           unnest([initial, rhyme, tone]) AS symbol
    FROM spelled),
training AS (SELECT (fold + unnest([1, 2, 3, 4])) % 5 AS fold, feature, speller, symbol FROM cells),
by_speller AS (
    SELECT fold, feature, speller, symbol FROM training GROUP BY fold, feature, speller, symbol
    QUALIFY row_number() OVER (
        PARTITION BY fold, feature, speller ORDER BY count(*) DESC, symbol) = 1),
overall AS (
    SELECT fold, feature, symbol FROM training GROUP BY fold, feature, symbol
    QUALIFY row_number() OVER (PARTITION BY fold, feature ORDER BY count(*) DESC, symbol) = 1),
guesses AS (
    SELECT syllable_id, feature, coalesce(s.symbol, o.symbol) AS guess FROM cells
    LEFT JOIN by_speller s USING (fold, feature, speller) LEFT JOIN overall o USING (fold, feature))
SELECT syllable_id, fold, initial, rhyme, tone,
       min(guess) FILTER (feature = 'initial') AS predicted_initial,
       min(guess) FILTER (feature = 'rhyme') AS predicted_rhyme,
       min(guess) FILTER (feature = 'tone') AS predicted_tone
FROM spelled JOIN guesses USING (syllable_id) GROUP BY ALL"""


def spelling_prediction_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the held-out accuracy of predicting initial, rhyme and tone from spelling alone."""
    predictions = prediction.predict_held_out(read_table(spark, data_dir, "syllables"))
    return prediction.compute_held_out_accuracy(predictions)


SPELLING_PREDICTION_ACCURACY_SQL = f"""
SELECT feature, count(*) AS n_syllables, count(*) FILTER (hit) AS n_right,
       n_right / n_syllables AS accuracy
FROM (SELECT unnest(['initial', 'rhyme', 'tone']) AS feature, unnest([
          initial = predicted_initial, rhyme = predicted_rhyme, tone = predicted_tone]) AS hit
      FROM ({PREDICT_SOUND_FROM_SPELLING_SQL}))
GROUP BY feature"""


def cluster_upper_spellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster upper spellers into two groups by their usage across divisions."""
    return clustering.cluster_upper_spellers(read_table(spark, data_dir, "syllables"))
