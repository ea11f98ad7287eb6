"""Plan shape: filters reach the scan, no Python in the hot paths, no global windows."""

from __future__ import annotations

from ledgerflow.operators import changes as ch
from ledgerflow.plans import topics


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_topic_filter_is_pushed_to_the_scan(spark, tables):
    df = topics.current_order_items(spark, tables["sf0.01"])
    p = plan(df)
    pushed = [line for line in p.split("PushedFilters: ")[1:]]
    assert pushed and "EqualTo(topic,shop.sales.order_items)" in pushed[0].split("]")[0]
    assert "msg_key" not in p.split("ReadSchema: ")[1].split("\n")[0]


def test_each_payload_is_parsed_once(spark, tables):
    for df in (topics.current_order_items(spark, tables["sf0.01"]), topics.dead_letter_messages(spark, tables["sf0.01"]),
               topics.normalize_change_times(spark, tables["sf0.01"])):
        assert df._jdf.queryExecution().optimizedPlan().toString().lower().count("parsejson") == 1


def test_record_dedup_is_hash_based(spark, tables):
    recs = ch.distinct_records(topics.messages(spark, tables["sf0.01"]))
    p = plan(recs)
    assert "HashAggregate" in p and "SortAggregate" not in p


def test_no_unpartitioned_window_over_fact_data(spark, tables):
    from ledgerflow.plans import streams
    p = plan(streams.late_item_events(spark, tables["sf0.01"]))
    for line in p.splitlines():
        if "Window [" in line and "partitionspecs" not in line.lower():
            assert "_pid" in line


def test_scale_conf_sizes_partitions():
    from ledgerflow.session import scale_conf
    conf = scale_conf(100 * 2 ** 40)
    assert int(conf["spark.sql.shuffle.partitions"]) == 100 * 2 ** 40 // (128 << 20)
    assert scale_conf(1)["spark.sql.shuffle.partitions"] == "200"
