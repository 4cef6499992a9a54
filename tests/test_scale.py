"""Scalability tests covering data skew, shuffles, query plans and fault tolerance."""

import statistics
from collections import Counter, defaultdict
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tallymill import scratch
from tallymill.cli import QUERIES
from tallymill.errors import JobError
from tallymill.graph import pagerank
from tallymill.graph.components import link_components
from tallymill.graph.link_graph import open_graph
from tallymill.jobs import links as link_jobs
from tallymill.operators import joins, medians
from tallymill.operators.ranking import with_position
from tallymill.session import (
    MAX_PARTITIONS_SETTING,
    MAX_TASK_ROWS,
    choose_partition_count,
    sql_settings,
)
from tests.compare import assert_matches_sql, collect_sorted_rows
from tests.test_queries import SQL

N_ROWS = 60_000


@pytest.fixture
def like_a_cluster(spark, monkeypatch):
    """Simulate a cluster: many uncoalesced partitions, no auto-broadcast, and salt buckets sized for the test data."""
    monkeypatch.setattr(joins, "ROWS_PER_SLICE", 1_000)
    settings = {
        "spark.sql.shuffle.partitions": 32,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with sql_settings(spark, settings):
        yield


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_max_partition_share(df, size_expr="1") -> float:
    sizes = [
        n
        for _, n in df.groupBy(F.spark_partition_id())
        .agg(F.expr(f"sum({size_expr})"))
        .collect()
    ]
    return max(sizes) / sum(sizes)


def test_salted_join_spreads_hot_key_across_partitions(spark, like_a_cluster):
    skewed = spark.range(0, N_ROWS, 1, 20).selectExpr("if(id % 3 = 0, 0, id) AS key")
    counts = skewed.groupBy("key").count()
    assert (
        get_max_partition_share(scratch.checkpoint(skewed.join(counts, "key"))) > 1 / 3
    )
    assert (
        get_max_partition_share(
            scratch.checkpoint(joins.salted_join(skewed, counts, "key"))
        )
        < 0.1
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, tiny_slices, how):
    left = spark.createDataFrame(
        [(key,) for key in [1] * 20 + [2] * 9 + [None] * 9 + [3, 4]], "key int"
    )
    lookup = spark.createDataFrame(
        [(1, "a"), (1, "b"), (3, "c"), (5, "d"), (None, "e")], "key int, value string"
    )
    assert collect_sorted_rows(
        joins.salted_join(left, lookup, "key", how)
    ) == collect_sorted_rows(left.join(lookup, "key", how))


def test_salted_join_avoids_column_name_collisions(spark, tiny_slices):
    left = spark.range(20).selectExpr(
        "id div 15 AS key", "id AS _slice", "id AS _HOT", "id AS `a.b`"
    )
    lookup = spark.range(2).selectExpr("id AS key", "'x' AS _slices", "'y' AS _slice_")
    assert collect_sorted_rows(
        joins.salted_join(left, lookup, "key")
    ) == collect_sorted_rows(left.join(lookup, "key"))


def test_skewed_edges_are_split_into_bounded_adjacency_lists(
    spark, like_a_cluster, monkeypatch
):
    monkeypatch.setattr("tallymill.session.MAX_TASK_ROWS", 3_000)
    edges = spark.range(0, N_ROWS, 1, 1).selectExpr(
        "if(id % 3 = 0, 0, id) AS src", "1L AS dst"
    )
    with open_graph(edges) as graph:
        for routes in (graph.routes(), graph.routes(backward=True)):
            assert collect_sorted_rows(
                routes.lists.selectExpr("max(size(receivers))", "sum(size(receivers))")
            ) == [(1_000, N_ROWS)]
            assert get_max_partition_share(routes.lists, "size(receivers)") < 0.15


@pytest.mark.parametrize("cached", [False, True])
@pytest.mark.parametrize("has_hub", [False, True])
def test_graph_iteration_does_not_shuffle_edges(
    spark, monkeypatch, tiny_slices, cached, has_hub
):
    monkeypatch.setattr("tallymill.session.MAX_TASK_ROWS", 50)
    monkeypatch.setattr(
        "tallymill.graph.link_graph.MIN_CACHED_SIZE", 0 if cached else 1_000
    )
    ring_edges = spark.range(110 if has_hub else 100).selectExpr(
        "if(id < 100, id, 0) AS src", "(id + 1) % 100 AS dst"
    )
    with open_graph(ring_edges) as graph:
        routes = graph.routes()
        values = scratch.checkpoint(graph.pages.groupBy("page").count())
        for _ in range(3):
            values = routes.send(values).groupBy("page").count()
        # One message shuffle per iteration; a hub adds a second to distribute the values to its salt buckets.
        assert get_physical_plan(values).count("Exchange hashpartitioning") == (
            6 if has_hub else 3
        )
        assert sum(n for _, n in values.collect()) == ring_edges.count()
        assert routes.lists.is_cached == cached
    assert not routes.lists.is_cached


@pytest.mark.parametrize(("links_to_hub", "shuffles"), [(1, 5), (60, 8)])
def test_ranks_are_reshuffled_only_for_hub_with_high_in_degree(
    spark, monkeypatch, tiny_slices, links_to_hub, shuffles
):
    monkeypatch.setattr("tallymill.session.MAX_TASK_ROWS", 50)
    links = [(i, (i + 1) % 100) for i in range(100)] + [(0, i) for i in range(10)]
    links += [(i + 1, 0) for i in range(links_to_hub)]
    out_degree, expected = Counter(src for src, _ in links), dict.fromkeys(
        range(100), 1.0
    )
    for _ in range(4):
        expected = {
            page: sum(
                expected[src] / out_degree[src] for src, dst in links if dst == page
            )
            for page in expected
        }
    with open_graph(spark.createDataFrame(links, "src bigint, dst bigint")) as graph:
        routes = graph.routes(graph.pages.select("page", "n_out"))
        mass = pagerank._iterate(
            routes, graph.pages.selectExpr("page", "1D AS rank"), "mass", 4
        )
        # One shuffle co-partitions the initial ranks with the adjacency lists, plus one message shuffle per iteration.
        assert get_physical_plan(mass).count("Exchange hashpartitioning") == shuffles
        assert dict(collect_sorted_rows(mass)) == pytest.approx(expected)


def test_scratch_cleanup_preserves_input_and_result(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(scratch, "shared_folder", lambda _: str(tmp_path))
    edges = scratch.scratch_table(
        spark.range(9).selectExpr("id AS src", "id + 1 AS dst")
    )
    components = link_components(edges)
    assert len(list(tmp_path.glob("table-*"))) == 2 and (
        components.count(),
        edges.count(),
    ) == (10, 9)


def test_numbered_copies_are_spread_across_partitions(spark, tiny_slices):
    copies = joins.numbered_copies(
        spark.createDataFrame([("a", 0), ("b", 3), ("c", 50)], "key string, n bigint")
    )
    assert collect_sorted_rows(copies) == [("b", i + 1) for i in range(3)] + [
        ("c", i + 1) for i in range(50)
    ]
    assert get_max_partition_share(copies) < 0.4


def test_open_graph_restores_session_config_on_error(spark):
    original_conf = spark.conf.getAll
    with pytest.raises(ZeroDivisionError), open_graph(
        spark.range(2).selectExpr("id AS src", "id AS dst")
    ):
        raise ZeroDivisionError
    assert spark.conf.getAll == original_conf


def test_partition_count_scales_with_row_count(spark):
    assert choose_partition_count(spark, 0) == 1
    assert choose_partition_count(spark, 50_000 * MAX_TASK_ROWS) == 50_000
    with sql_settings(spark, {MAX_PARTITIONS_SETTING: 900_000}):
        assert choose_partition_count(spark, 1_000_000 * MAX_TASK_ROWS) == 900_000


def test_global_row_numbering_avoids_single_partition(spark, like_a_cluster):
    numbered = with_position(
        spark.range(N_ROWS).selectExpr("id", "id % 3 != 0 AS later"), ["later", "id"]
    )
    assert get_max_partition_share(numbered) < 0.1
    assert [row.id for row in numbered.collect()] == sorted(
        range(N_ROWS), key=lambda i: i % 3 != 0
    )
    assert [row.position for row in numbered.collect()] == list(range(1, N_ROWS + 1))


def test_medians_are_exact_across_value_buckets(spark, monkeypatch):
    monkeypatch.setattr(medians, "BAND_WIDTH", 4)
    values = spark.range(600).selectExpr(
        "pmod(xxhash64(id), 150) AS key", "xxhash64(id, 1) % 15 AS value"
    )
    groups = defaultdict(list)
    for key, value in values.collect():
        groups[key].append(value)
    actual = medians.exact_median(
        values.groupBy("key", "value").agg(F.count("*").alias("n")), "key", "value"
    )
    assert dict(collect_sorted_rows(actual)) == {
        key: statistics.median(group) for key, group in groups.items()
    }


@pytest.mark.parametrize(
    "name",
    [
        "host_top_visitors",
        "top_words_per_language",
        "top_unanswered_questions",
        "co_visitors",
    ],
)
def test_window_group_limit_is_applied_before_shuffle(spark, odd_dir, name):
    limits = [
        line
        for line in get_physical_plan(QUERIES[name](spark, odd_dir)).splitlines()
        if "WindowGroupLimit" in line
    ]
    assert any(line.endswith("Partial") for line in limits)


def test_top_n_query_prunes_columns_and_avoids_global_sort(spark, odd_dir):
    with sql_settings(spark, {"spark.sql.maxMetadataStringLength": 1_000}):
        plan = get_physical_plan(QUERIES["top_scored_posts"](spark, odd_dir))
    assert "TakeOrderedAndProject" in plan
    assert "PushedFilters: [IsNotNull(score)]" in plan
    assert "ReadSchema: struct<post_id:bigint,score:int>" in plan


def test_timestamps_are_parsed_once_despite_downstream_filters(spark, odd_dir):
    assert (
        get_physical_plan(QUERIES["appointment_delays"](spark, odd_dir)).count("RLIKE")
        == 2
    )


@pytest.mark.parametrize(
    "name", ["pagerank_taxed", "league_related_pages", "visit_lines_sorted"]
)
def test_query_recovers_from_executor_loss_after_each_checkpoint(
    spark, odd_dir, tiny_slices, monkeypatch, name
):
    env = getattr(spark._jvm, "org.apache.spark.SparkEnv").get()
    dataframe_cls = type(spark.range(1))
    original_checkpoint = dataframe_cls.checkpoint

    def checkpoint_and_simulate_executor_loss(df):
        checkpointed_df = original_checkpoint(df)
        env.mapOutputTracker().removeOutputsOnExecutor(env.executorId())
        for rdd_id in spark._jsc.getPersistentRDDs():
            env.blockManager().master().removeRdd(rdd_id, True)
        return checkpointed_df

    monkeypatch.setattr("tallymill.graph.link_graph.MIN_CACHED_SIZE", 0)
    monkeypatch.setattr(
        dataframe_cls, "checkpoint", checkpoint_and_simulate_executor_loss
    )
    assert_matches_sql(QUERIES[name](spark, odd_dir), SQL[name], odd_dir)


@pytest.mark.parametrize(
    "name", ["orphan_pages", "dangling_links", "top_linked_pages", "league_rank"]
)
def test_line_metrics_are_correct_after_read_stage_retry(
    spark, text_file, out, monkeypatch, name
):
    env = getattr(spark._jvm, "org.apache.spark.SparkEnv").get()
    dataframe_cls = type(spark.range(1))
    original_checkpoint = dataframe_cls.checkpoint

    def drop_shuffle_output_and_checkpoint(df):
        # With adaptive query execution, planning the final stage runs all earlier stages.
        df._jdf.queryExecution().toRdd()
        env.mapOutputTracker().removeOutputsOnExecutor(env.executorId())
        return original_checkpoint(df)

    monkeypatch.setattr(dataframe_cls, "checkpoint", drop_shuffle_output_and_checkpoint)
    crawl_path = text_file("crawl", "1: 2 3", "2: 1", "", "x: 1", "4:")
    league_args = [text_file("league", "2")] if name == "league_rank" else []
    assert getattr(link_jobs, name)(spark, crawl_path, out, *league_args).metrics == {
        "lines": 5,
        "skipped_lines": 2,
    }


def test_intermediate_results_use_configured_checkpoint_dir(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(scratch, "CHECKPOINT_SETTING", "test.checkpoint.dir")
    with sql_settings(spark, {"test.checkpoint.dir": str(tmp_path)}):
        assert (
            scratch.checkpoint(spark.range(3)).count()
            == scratch.scratch_table(spark.range(3)).count()
            == 3
        )
    assert (
        len(list(tmp_path.glob("*/rdd-*"))) == len(list(tmp_path.glob("table-*"))) == 1
    )


def mock_session_without_checkpoint_dir(master: str):
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    return SimpleNamespace(conf={}, sparkContext=context)


def test_checkpoint_dir_is_required_outside_local_mode():
    assert Path(
        scratch.shared_folder(mock_session_without_checkpoint_dir("local[8]"))
    ).is_dir()
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(JobError, match="spark.checkpoint.dir"):
            scratch.shared_folder(mock_session_without_checkpoint_dir(master))
