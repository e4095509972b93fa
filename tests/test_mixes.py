"""Test product mix nearest neighbours and clustering against brute-force NumPy distances."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import lit

from cargomix.columns import ACTUAL_WEIGHT, ROUTE_KEY, SERIES_KEY, build_schema_ddl
from cargomix.mixes import clusters
from cargomix.mixes.clusters import cluster_routes
from cargomix.mixes.neighbours import PEER_KEY, find_nearest_routes
from cargomix.plans import panel_sql, reports
from cargomix.small_tables import create_small_df
from tests.tables import run_sql


def build_share_matrix(rows: pd.DataFrame, value_col: str) -> pd.DataFrame:
    sums = rows.pivot_table(value_col, list(ROUTE_KEY), "product", "sum", fill_value=0)
    return sums.div(sums.sum(axis=1), axis=0)


def make_mixes_df_and_matrix(spark, mixes: list[dict]):
    rows = [
        (str(i), "", *entry) for i, mix in enumerate(mixes) for entry in mix.items()
    ]
    mixes_df = create_small_df(spark, rows, build_schema_ddl(*SERIES_KEY, "share"))
    return mixes_df, build_share_matrix(
        pd.DataFrame(rows, columns=mixes_df.columns), "share"
    )


def make_edge_case_mixes() -> list[dict]:
    """Build mixes where a third are identical and some have a unique product or a negative share."""
    random_shares = np.random.default_rng(8).dirichlet([0.4] * 5, size=120)
    return [
        *[{"A": 1.0}] * 70,
        *(dict(zip("ABCDE", shares)) for shares in random_shares),
        *({"B": 0.5, f"only here {i}": 0.5} for i in range(10)),
        {"A": 1.5, "": -0.5},  # A credit note produces a negative share.
    ]


@pytest.fixture(scope="module")
def network(data_dir):
    return build_share_matrix(
        run_sql(data_dir, panel_sql.WEIGHT_SHARES).to_pandas(), ACTUAL_WEIGHT
    )


def check_neighbours(neighbours_df, matrix: pd.DataFrame, tolerance: float) -> None:
    routes = (
        neighbours_df.toArrow()
        .to_pandas()
        .sort_values("peer_rank")
        .groupby(list(ROUTE_KEY))
    )
    assert routes.ngroups == len(matrix)
    for route, rows in routes:
        distances = pd.Series(
            np.linalg.norm(matrix - matrix.loc[route], axis=1), matrix.index
        ).drop(route)
        nearest_distances = np.sort(distances)[:5]
        peers = list(rows[list(PEER_KEY)].itertuples(index=False, name=None))
        assert rows.peer_rank.tolist() == list(range(1, len(set(peers)) + 1))
        np.testing.assert_allclose(rows.distance, distances[peers], atol=1e-12)
        np.testing.assert_allclose(
            rows.distance, nearest_distances, atol=tolerance + 1e-7
        )


@pytest.mark.parametrize("tolerance", [0, 0.05])
def test_finds_neighbours_across_cells_and_blocks(spark, tolerance):
    mixes_df, matrix = make_mixes_df_and_matrix(spark, make_edge_case_mixes())
    check_neighbours(
        find_nearest_routes(mixes_df, tolerance=tolerance, cell_routes=6),
        matrix,
        tolerance,
    )


def test_small_input_returns_all_other_routes_as_neighbours(spark):
    mixes_df, matrix = make_mixes_df_and_matrix(
        spark, [{"A": 1.0}, {"B": 1.0}, {"A": 0.5, "B": 0.5}]
    )
    check_neighbours(find_nearest_routes(mixes_df), matrix, 0)
    assert find_nearest_routes(mixes_df.where("origin_city = '0'")).isEmpty()
    assert find_nearest_routes(mixes_df.limit(0)).isEmpty()


def test_network_neighbours_are_within_tolerance(spark, data_dir, network):
    check_neighbours(reports.similar_routes_by_mix(spark, data_dir), network, 0.01)


def check_clusters(clusters_df, matrix: pd.DataFrame, num_clusters: int) -> float:
    """Check cluster assignments and return the ratio of within-cluster to total sum of squares."""
    rows = clusters_df.toArrow().to_pandas().set_index(list(ROUTE_KEY)).sort_index()
    assert rows.index.equals(matrix.index)
    assert (
        rows.cluster_no.nunique() == num_clusters
        and rows.cluster_no.between(1, 8).all()
    )
    centroids = matrix.groupby(rows.cluster_no).mean()
    assigned_distances = np.linalg.norm(
        matrix - centroids.loc[rows.cluster_no].to_numpy(), axis=1
    )
    nearest_distances = np.min(
        [
            np.linalg.norm(matrix - centroid, axis=1)
            for centroid in centroids.to_numpy()
        ],
        axis=0,
    )
    np.testing.assert_allclose(rows.distance, assigned_distances, atol=1e-7)
    assert np.mean(assigned_distances <= nearest_distances + 1e-9) >= 0.98
    return np.sum(assigned_distances**2) / np.sum(
        (matrix - matrix.mean()).to_numpy() ** 2
    )


def test_network_clusters_have_low_within_cluster_variance(spark, data_dir, network):
    assert (
        check_clusters(reports.route_mix_clusters(spark, data_dir), network, 8) <= 0.6
    )


def test_clustering_converges_from_poor_initialization(spark, monkeypatch):
    mixes_df, matrix = make_mixes_df_and_matrix(
        spark, [{"A": 1.0}] * 20 + [{"B": 1.0}] * 6 + [{"C": 1.0}] * 5
    )
    single_cluster_df = mixes_df.select(*ROUTE_KEY, lit(1).alias("cluster_no"))
    monkeypatch.setattr(clusters, "_k_means", lambda *_: single_cluster_df)
    assert check_clusters(cluster_routes(mixes_df, 3), matrix, 3) == 0


def test_recovers_eight_clusters_across_256_products(spark):
    rng = np.random.default_rng(2)
    true_labels = np.repeat(range(8), range(10, 90, 10))
    mixes = [
        {str(32 * label + i): share for i, share in enumerate(rng.dirichlet([8] * 32))}
        for label in true_labels
    ]
    assignments = {
        int(row.origin_city): row.cluster_no
        for row in cluster_routes(make_mixes_df_and_matrix(spark, mixes)[0]).collect()
    }
    label_pairs = {
        (true_labels[i], cluster_no) for i, cluster_no in assignments.items()
    }
    assert len(set(assignments.values())) == len(label_pairs) == 8


def test_cluster_count_does_not_exceed_distinct_mix_count(spark):
    mixes_df, matrix = make_mixes_df_and_matrix(
        spark, [{"A": 1.0}] * 9 + [{"A": 0.1, "B": 0.9}] * 3
    )
    check_clusters(cluster_routes(mixes_df), matrix, 2)
    assert cluster_routes(mixes_df.limit(0)).isEmpty()
