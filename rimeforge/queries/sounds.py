"""Queries on the sound system: cross-tabulations, contrasts, exceptions and unattested sounds."""

from pyspark.sql import DataFrame, SparkSession

from rimeforge.plans import contrasts, exceptions, tabulations
from rimeforge.queries import shared_sql as sql
from rimeforge.sources.datasets import read_table, read_tables

_RULE_TABLES = ("allowed_onsets", "allowed_finals")

_FEATURE_NAMES = "['initial', 'rounding', 'division_no', 'chongniu', 'rhyme', 'tone']"
_FEATURE_TEXTS = """[initial, coalesce(rounding, ''), division_no::TEXT, coalesce(chongniu, ''),
    rhyme, tone]"""

# Defines the `framed` CTE. Requires a `sounds` CTE whose column `v` lists the six features as text.
_FRAMED = f"""
framed AS (
    SELECT *, {_FEATURE_NAMES}[i] AS feature, v[i] AS symbol, v[:i - 1] || v[i + 1:] AS frame
    FROM (SELECT *, unnest([1, 2, 3, 4, 5, 6]) AS i FROM sounds))"""


def initial_by_division(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count syllables per initial, pivoted on the four divisions."""
    return tabulations.initial_by_division(read_table(spark, data_dir, "syllables"))


INITIAL_BY_DIVISION_SQL = f"""
WITH {sql.FULL_SYLLABLES_CTE}
SELECT initial_no, initial,
       count(*) FILTER (division_no = 1) AS d1, count(*) FILTER (division_no = 2) AS d2,
       count(*) FILTER (division_no = 3) AS d3, count(*) FILTER (division_no = 4) AS d4
FROM full_syllables GROUP BY ALL"""


def rhyme_by_rounding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count syllables per rhyme and division, pivoted on rounding (open, closed or neutral)."""
    return tabulations.tabulate_rhyme_by_rounding(
        read_table(spark, data_dir, "syllables")
    )


RHYME_BY_ROUNDING_SQL = f"""
WITH {sql.FULL_SYLLABLES_CTE}
SELECT rhyme_no, rhyme, division_no, count(*) FILTER (rounding = '開') AS n_open,
       count(*) FILTER (rounding = '合') AS n_closed, count(*) - count(rounding) AS n_neutral
FROM full_syllables GROUP BY ALL"""


def tone_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group syllables that differ only in tone and report the tones missing from each series."""
    return tabulations.build_tone_series(read_table(spark, data_dir, "syllables"))


TONE_SERIES_SQL = """
SELECT initial, rounding, division_no, chongniu, rhyme,
       count(*) FILTER (tone = '平') AS n_level, count(*) FILTER (tone = '上') AS n_rising,
       count(*) FILTER (tone = '去') AS n_departing, count(*) FILTER (tone = '入') AS n_entering,
       count(*) - n_level - n_rising - n_departing - n_entering AS n_other,
       if(n_level = 0, '平', '') || if(n_rising = 0, '上', '') || if(n_departing = 0, '去', '')
           || if(n_entering = 0, '入', '') AS missing_tones
FROM syllables GROUP BY 1, 2, 3, 4, 5"""


def rhyme_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the dictionary into a rhyme chart with one character per initial, tone and division."""
    return tabulations.build_rhyme_chart(
        *read_tables(spark, data_dir, "syllables", "headwords")
    )


RHYME_CHART_SQL = """
SELECT rhyme, rounding, tone, initial,
       arg_min(headword, headword_id) FILTER (division_no = 1) AS d1,
       arg_min(headword, headword_id) FILTER (division_no = 2) AS d2,
       arg_min(headword, headword_id) FILTER (division_no = 3) AS d3,
       arg_min(headword, headword_id) FILTER (division_no = 4) AS d4,
       count(DISTINCT s.syllable_id) AS n_syllables
FROM syllables s LEFT JOIN headwords h ON h.syllable_id = s.syllable_id AND headword <> ''
GROUP BY ALL"""


def category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count syllables, entries and characters by rhyme group, rhyme and tone, with subtotals."""
    return tabulations.compute_category_totals(
        *read_tables(spark, data_dir, "syllables", "headwords")
    )


CATEGORY_TOTALS_SQL = f"""
WITH {sql.FULL_SYLLABLES_CTE}
SELECT (3 - grouping(rhyme_group) - grouping(rhyme) - grouping(tone))::INT AS depth,
       rhyme_group, rhyme, tone, count(DISTINCT syllable_id) AS n_syllables,
       count(headword_id) AS n_entries, count(DISTINCT headword) AS n_headwords
FROM full_syllables LEFT JOIN headwords USING (syllable_id)
GROUP BY ROLLUP (rhyme_group, rhyme, tone) HAVING count(*) > 0"""


def feature_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the entropies and mutual information for each pair of features."""
    return tabulations.compute_feature_dependence(
        read_table(spark, data_dir, "syllables")
    )


FEATURE_DEPENDENCE_SQL = f"""
WITH cells AS (
    SELECT syllable_id, unnest([1, 2, 3, 4, 5, 6]) AS i, unnest({_FEATURE_NAMES}) AS feature,
           unnest({_FEATURE_TEXTS}) AS symbol
    FROM syllables)
SELECT a.feature AS feature_a, b.feature AS feature_b,
       count(DISTINCT (a.symbol, b.symbol)) AS n_combinations,
       entropy(a.symbol) AS entropy_a, entropy(b.symbol) AS entropy_b,
       entropy_a + entropy_b - entropy((a.symbol, b.symbol)) AS mutual_information
FROM cells a JOIN cells b ON a.syllable_id = b.syllable_id AND a.i < b.i GROUP BY 1, 2"""


def chongniu_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sounds that occur in both chongniu classes and count their shared lower spellers."""
    return contrasts.find_chongniu_pairs(read_table(spark, data_dir, "syllables"))


CHONGNIU_PAIRS_SQL = """
SELECT min(syllable_id) FILTER (chongniu = 'A') AS a_syllable_id,
       min(syllable_id) FILTER (chongniu = 'B') AS b_syllable_id,
       initial, rounding, division_no, rhyme, tone,
       count(*) FILTER (chongniu = 'A') AS n_a, count(*) FILTER (chongniu = 'B') AS n_b,
       count(DISTINCT chongniu || lower_speller) - count(DISTINCT lower_speller) AS n_shared_lower
FROM syllables WHERE chongniu IS NOT NULL GROUP BY ALL HAVING count(DISTINCT chongniu) = 2"""


def minimal_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the minimal pairs of sounds and of words for each feature contrast."""
    return contrasts.count_minimal_pairs(
        *read_tables(spark, data_dir, "syllables", "headwords")
    )


MINIMAL_PAIR_COUNTS_SQL = f"""
WITH sounds AS (
    SELECT {_FEATURE_TEXTS} AS v, count(DISTINCT nullif(headword, '')) AS weight
    FROM syllables LEFT JOIN headwords USING (syllable_id) GROUP BY ALL),
{_FRAMED}
SELECT feature, a.symbol AS value_a, b.symbol AS value_b, count(*) AS n_pairs,
       sum(a.weight * b.weight)::BIGINT AS n_word_pairs
FROM framed a JOIN framed b USING (feature, frame) WHERE a.symbol < b.symbol GROUP BY ALL"""


def reading_alternations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count single-feature alternations between readings of the same character."""
    return contrasts.count_reading_alternations(
        *read_tables(spark, data_dir, "headwords", "syllables")
    )


READING_ALTERNATIONS_SQL = f"""
WITH sounds AS (
    SELECT DISTINCT headword, {_FEATURE_TEXTS} AS v
    FROM syllables JOIN headwords USING (syllable_id) WHERE headword <> ''),
{_FRAMED}
SELECT feature, a.symbol AS value_a, b.symbol AS value_b,
       count(DISTINCT headword) AS n_headwords, min(headword) AS example
FROM framed a JOIN framed b USING (headword, feature, frame)
WHERE a.symbol < b.symbol GROUP BY ALL"""


def find_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find syllables whose onset or final is not among the user's allowed combinations."""
    tables = read_tables(spark, data_dir, "syllables", "headwords", *_RULE_TABLES)
    return exceptions.find_exceptions(*tables)


FIND_EXCEPTIONS_SQL = f"""
WITH {sql.FULL_SYLLABLES_CTE},
broken AS (
    SELECT syllable_id, 'onset' AS rule, description FROM full_syllables s
    ANTI JOIN allowed_onsets a
        ON (a.initial_group, a.division_no) IS NOT DISTINCT FROM (s.initial_group, s.division_no)
    UNION ALL
    SELECT syllable_id, 'final', description FROM full_syllables s
    ANTI JOIN allowed_finals a ON (a.rhyme, a.division_no, a.rounding, a.tone)
        IS NOT DISTINCT FROM (s.rhyme, s.division_no, s.rounding, s.tone))
SELECT syllable_id, rule, description, count(headword_id) AS n_entries,
       arg_min(headword, headword_id) AS lead_headword
FROM broken LEFT JOIN headwords USING (syllable_id) GROUP BY ALL"""


def unattested_sounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sounds that the user's rules allow but that have no matching syllable."""
    return exceptions.find_unattested_sounds(
        *read_tables(spark, data_dir, "syllables", *_RULE_TABLES)
    )


UNATTESTED_SOUNDS_SQL = f"""
WITH {sql.FULL_SYLLABLES_CTE}
SELECT initial, f.rhyme, f.division_no, f.rounding, f.tone
FROM (SELECT unnest(split({sql.INITIAL_LIST}, '')) AS initial)
LEFT JOIN classes ON kind = 'initial_group' AND symbol = initial
JOIN allowed_onsets o ON o.initial_group IS NOT DISTINCT FROM label
JOIN allowed_finals f ON f.division_no IS NOT DISTINCT FROM o.division_no
EXCEPT SELECT initial, rhyme, division_no, rounding, tone FROM syllables"""


def rare_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find syllables with a feature value whose frequency is under 2% for their initial or rhyme."""
    return exceptions.find_rare_combinations(read_table(spark, data_dir, "syllables"))


RARE_COMBINATIONS_SQL = """
SELECT syllable_id, context, feature,
       count(*) OVER (PARTITION BY context, feature, given, symbol) AS n_same,
       count(*) OVER (PARTITION BY context, feature, given) AS n_context
FROM syllables, LATERAL (VALUES
    ('initial', initial, 'division_no', division_no::TEXT),
    ('rhyme', rhyme, 'division_no', division_no::TEXT), ('rhyme', rhyme, 'rounding', rounding),
    ('rhyme', rhyme, 'chongniu', chongniu), ('rhyme', rhyme, 'tone', tone)
) AS pairs(context, given, feature, symbol)
QUALIFY 50 * n_same < n_context"""


def syllable_surprisal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each syllable's surprisal so that editors can review outliers first."""
    return exceptions.compute_syllable_surprisal(
        read_table(spark, data_dir, "syllables")
    )


SYLLABLE_SURPRISAL_SQL = """
WITH factors AS (
    SELECT syllable_id, count(*) OVER (PARTITION BY factor, given, symbol) AS c,
           count(*) OVER (PARTITION BY factor, given) AS n,
           count(DISTINCT [symbol]) OVER (PARTITION BY factor) AS k
    FROM syllables, LATERAL (VALUES
        (1, NULL, rhyme), (2, rhyme, division_no::TEXT), (3, rhyme, rounding), (4, rhyme, chongniu),
        (5, rhyme, tone), (6, rhyme, lower_speller), (7, division_no::TEXT, initial),
        (8, initial, upper_speller)) AS pairs(factor, given, symbol))
SELECT syllable_id, -sum(log2((c + 1) / (n + k))) AS surprisal FROM factors GROUP BY syllable_id"""
