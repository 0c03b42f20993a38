import math

import numpy as np
import pytest

from rimeforge.llm import queries
from rimeforge.llm.arrays import normalize_rows
from rimeforge.llm.binary_codes import fit_index, learn_rotation
from rimeforge.llm.embedding_dedup import find_embedding_duplicates
from rimeforge.llm.tables import read_table
from tests.llm.support import reference_components, with_conflicting_columns
from tests.support import count_jobs, make_df, rows

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>, kind int"
RESULT_COLUMNS = ("vec_id", "n_links", "component_id")


def rotate_vectors(rng, unit_vectors, cosine):
    noise = rng.standard_normal(unit_vectors.shape)
    orthogonal = normalize_rows(
        noise - unit_vectors * (unit_vectors * noise).sum(axis=1, keepdims=True)
    )
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * orthogonal


def brute_force_components(data):
    ids, vectors, kinds = map(np.array, zip(*data))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    a, b = np.nonzero(
        np.triu(
            (unit_vectors @ unit_vectors.T >= 0.98) & np.equal.outer(kinds, kinds), 1
        )
    )
    return reference_components(ids.tolist(), zip(ids[a].tolist(), ids[b].tolist()))


def test_query_matches_brute_force(spark, sample_dir):
    data = rows(read_table(spark, sample_dir, "embeddings"))
    assert rows(
        queries.embedding_duplicates(spark, sample_dir), *RESULT_COLUMNS
    ) == brute_force_components(data)


@pytest.mark.parametrize("n_dimensions, shift", [(64, 0), (200, 1.5)])
def test_high_recall_and_no_false_positives_near_threshold(spark, n_dimensions, shift):
    rng = np.random.default_rng(1)
    unit_vectors = normalize_rows(rng.standard_normal((1000, n_dimensions)) + shift)
    above = rotate_vectors(rng, unit_vectors[:700], 0.9801)
    below = rotate_vectors(rng, unit_vectors[700:], 0.9799)
    vectors = [*unit_vectors, *3 * above, *below]
    data = [(i, vector.tolist(), 0) for i, vector in enumerate(vectors)]
    actual = np.array(
        rows(
            find_embedding_duplicates(make_df(spark, data, VECTOR_SCHEMA)),
            *RESULT_COLUMNS,
        )
    )[:, 1]
    expected = np.array(brute_force_components(data))[:, 1]
    assert (actual <= expected).all() and actual.sum() >= 0.99 * expected.sum() > 0


def test_skewed_groups_have_exact_link_counts_within_kind(spark, as_if_large):
    rng = np.random.default_rng(2)
    unit_vectors = normalize_rows(rng.standard_normal((600, 32)))
    vectors = [
        *unit_vectors,
        *rotate_vectors(rng, unit_vectors[[0] * 1500], 0.998),
        *unit_vectors[[1] * 900],
    ]
    data = [(i, vector.tolist(), int(i % 5 == 0)) for i, vector in enumerate(vectors)]
    result_df = find_embedding_duplicates(
        make_df(spark, data, VECTOR_SCHEMA), within="kind"
    )
    assert rows(result_df, *RESULT_COLUMNS) == brute_force_components(data)


def test_handles_edge_case_vectors_ids_and_conflicting_columns(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    data = [(i, vector, 0) for i, vector in enumerate(invalid_vectors * 2)]
    data += [(20, [1.0, 2.0], 0)] * 2 + [(21, [1e300, 2e300], 0), (None, [1.0, 2.0], 0)]
    data += [(22, [1.0, 2.0], None), (23, [1.0, 2.0], None), (24, [1.0, 2.0], 1)]
    data += [
        (25, [1.0, 2.0, 0.0], 0),
        (26, [-3.0], 0),
        (27, [-1e-300], 0),
        (28, [1.0], 0),
    ]
    df = with_conflicting_columns(
        make_df(spark, data, VECTOR_SCHEMA), "vector", "scope", "kept", "n_links"
    )
    duplicates = {
        20: (1, 20, True),
        21: (1, 20, False),
        26: (1, 26, True),
        27: (1, 26, False),
    }
    expected = [
        (i, *duplicates.get(i, (0, i, True))) for i in [*range(12), *range(20, 29)]
    ]
    assert rows(find_embedding_duplicates(df, within="kind")) == expected


def test_job_count_does_not_grow_with_distinct_dimensions(spark):
    rng = np.random.default_rng(5)

    def check_duplicates(dimensions):
        unit_vectors = [
            normalize_rows(rng.standard_normal((1, dim))) for dim in dimensions
        ]
        vectors = unit_vectors + [
            rotate_vectors(rng, unit, cosine)
            for cosine in (0.99, 0.9)
            for unit in unit_vectors
        ]
        data = [(i, vector[0].tolist(), 0) for i, vector in enumerate(vectors)]
        expected = [(i, 1, i % 50) if i < 100 else (i, 0, i) for i in range(150)]
        assert (
            rows(
                find_embedding_duplicates(make_df(spark, data, VECTOR_SCHEMA)),
                *RESULT_COLUMNS,
            )
            == expected
        )

    baseline_jobs = count_jobs(spark, lambda: check_duplicates([40] * 50))
    assert (
        count_jobs(spark, lambda: check_duplicates([*range(20, 118, 2), 100_000]))
        <= baseline_jobs + 3
    )


def test_cosine_threshold_is_inclusive(spark):
    vectors = [
        [1.0, 0.0, 0.0, 0.0],
        [49.0, 7.0, 5.0, 5.0],
        [49.0, -7.0, -5.0, -5.000001],
    ]
    df = make_df(
        spark, [(i, vector, 0) for i, vector in enumerate(vectors)], VECTOR_SCHEMA
    )
    assert rows(find_embedding_duplicates(df), *RESULT_COLUMNS) == [
        (0, 1, 0),
        (1, 1, 0),
        (2, 0, 2),
    ]


def test_empty_input_returns_no_rows(spark):
    assert rows(find_embedding_duplicates(make_df(spark, [], VECTOR_SCHEMA))) == []


def test_learned_rotation_quantizes_better_than_random_rotation():
    rng = np.random.default_rng(3)
    points = rng.standard_normal((2000, 16)) * np.geomspace(3, 0.3, 16)
    learned_rotation = learn_rotation(points, rng)
    random_rotation = np.linalg.qr(rng.standard_normal((16, 16)))[0]
    assert learned_rotation @ learned_rotation.T == pytest.approx(np.eye(16), abs=1e-9)
    assert (
        np.abs(points @ learned_rotation).sum() > np.abs(points @ random_rotation).sum()
    )


def test_bits_are_balanced_and_hash_tables_scale_with_vector_count():
    sample = normalize_rows(np.random.default_rng(4).standard_normal((1000, 64)) + 0.3)
    small, large = (
        fit_index(sample, n_vectors, 0.98, 0.99) for n_vectors in (10**3, 10**8)
    )
    assert np.abs(small.bits(sample).mean(axis=0) - 0.5).max() < 0.08
    assert large.table_bits >= small.table_bits + 15 and large.n_tables > small.n_tables
