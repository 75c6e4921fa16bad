"""The daily refresh over a small environment: all datasets, rerun laws, catalog."""

from collections import Counter

from ledgerline.sources.tables import Environment
from ledgerline.streaming import refresh

from feeds import GOLDEN, scratch, write_feeds


def test_published_tables_scan_as_snapshot_and_stream(spark, tmp_path):
    from ledgerline.sources.tables import scan_table
    landing = write_feeds(spark, scratch(tmp_path), GOLDEN)
    env = Environment("s" + tmp_path.name[-6:].replace("-", "_"), scratch(tmp_path))
    refresh.ingest_layers(spark, env, refresh.feed_sources(spark, landing), "2025-07-01")
    dataset = {d.name: d for d in refresh.datasets()}["silver_orders"]
    assert scan_table(spark, env, dataset).count() == 1
    stream = scan_table(spark, env, dataset, streaming=True)
    assert stream.isStreaming and "order_id" in stream.columns


def test_refresh_stopped_midway_reaches_the_same_counts(spark, tmp_path):
    from ledgerline.sources.feeds import ENTITIES
    landing = write_feeds(spark, scratch(tmp_path), GOLDEN)
    sources = refresh.feed_sources(spark, landing)
    whole = Environment("w" + tmp_path.name[-6:].replace("-", "_"), scratch(tmp_path))
    expected = {r.dataset: r.row_count for r in
                refresh.incremental_refresh(spark, whole, landing, "2025-07-01").collect()}
    cut = Environment("c" + tmp_path.name[-6:].replace("-", "_"), scratch(tmp_path))
    refresh.ingest_layers(spark, cut, sources, "2025-07-01", entities=ENTITIES[:3])  # stopped
    resumed = {r.dataset: r.row_count for r in
               refresh.incremental_refresh(spark, cut, landing, "2025-07-01").collect()}
    assert resumed == expected


def test_views_of_the_stored_join_equal_views_joined_directly(spark, data_root):
    from ledgerline.operators import views
    from ledgerline.plans.layers import silver_set
    from ledgerline.sources.tables import stored
    sides = silver_set(spark, f"{data_root}/odd", "tocpmd")
    context = stored(views.transaction_context(*sides), "transaction-context")
    for project, view in ((views.service_projection, views.customer_service),
                          (views.risk_projection, views.risk_operations)):
        once, direct = (df.drop("_processed_at") for df in (project(context), view(*sides)))
        assert once.schema.simpleString() == direct.schema.simpleString()
        assert Counter(once.collect()) == Counter(direct.collect()) != Counter()


def test_refresh_leaves_no_shuffle_files_or_intermediate_joins(spark, tmp_path, monkeypatch):
    from pathlib import Path
    from ledgerline.session import shared_root
    shuffled = lambda: set(Path(spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager()
                                .diskBlockManager().localDirs()[0].getPath()).glob("*/shuffle_*"))
    contexts = lambda: set(Path(shared_root(spark).removeprefix("file:"), "ledgerline").glob("transaction-context-*"))
    env = Environment("d" + tmp_path.name[-6:].replace("-", "_"), scratch(tmp_path))
    refresh.ingest_layers(spark, env, refresh.feed_sources(spark, write_feeds(spark, scratch(tmp_path), GOLDEN)), "2025-07-01")
    monkeypatch.setattr(refresh, "materialize", lambda df, *a, real=refresh.materialize: real(df.repartition(2), *a))
    files, joins = shuffled(), contexts()
    with refresh.shuffle_files_removed(spark):
        refresh.build_views(spark, env, "2025-07-01")
    assert shuffled() <= files and contexts() == joins


def test_first_load_and_later_arrivals_join_alike(spark, data_root):
    from pyspark.sql import functions as F
    from ledgerline.operators import views
    from ledgerline.plans.layers import silver_set
    now = F.lit("2025-07-01").cast("timestamp")  # all rows arrived together, so that only one side completes them
    sides = {a: s.withColumn("_processed_at", now) for a, s in zip("tocpmd", silver_set(spark, f"{data_root}/odd", "tocpmd"))}
    for newest in "to":
        few, all_rows = (Counter(views.risk_operations(**sides, newest=newest, loading=loading)
                                 .drop("_processed_at").collect()) for loading in (False, True))
        assert few == all_rows and bool(few) == (newest == "t")
