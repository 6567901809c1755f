"""Names, labels and types of samples, by the parts of their bean."""

import pytest

from souk.operators.bean_names import NamingRule, relabel

SCHEMA = "instance string, job string, bean string, ts timestamp, value double"


def reported(spark, bean, value=2.0, **options):
    rows = relabel(spark.createDataFrame([("b1", "kafka", bean, None, value)], SCHEMA), **options).collect()
    return [(r["metric"], r["type"], r["value"], dict(r["labels"])) for r in rows]


OWN = {"instance": "b1", "job": "kafka"}


@pytest.mark.parametrize("bean, metric, kind, value, labels", [
    ("kafka.server<type=BrokerTopicMetrics, name=BytesInPerSec, topic=shop-raw><>Count",
     "kafka_server_broker_topic_metrics_bytes_in_per_sec_total", "COUNTER", 2.0, {"topic": "shop-raw"}),
    ("kafka.network<type=RequestMetrics, name=RequestsPerSec, request=Produce, version=9><>Count",
     "kafka_network_request_metrics_requests_per_sec_total", "COUNTER", 2.0, {"request": "Produce", "version": "9"}),
    ("kafka.server<type=FetcherLagMetrics, name=ConsumerLag, clientId=F-0, topic=t, partition=0><>Value",
     "kafka_server_fetcher_lag_metrics_consumer_lag", "GAUGE", 2.0, {"clientid": "F-0", "topic": "t", "partition": "0"}),
    ("java.lang<type=Memory><HeapMemoryUsage>used", "java_lang_memory_heap_memory_usage_used", "GAUGE", 2.0, {}),
    ("java.lang<type=GarbageCollector, name=G1 Old><>CollectionTime",
     "java_lang_garbage_collector_collection_time_seconds_total", "COUNTER", 0.002, {"name": "G1 Old"}),
    ("a.b<type=T, x=1, x=2, job=other><>Value", "a_b_t", "GAUGE", 2.0, {"x": "1"}),
    ("a.b<><>Value", "a_b", "GAUGE", 2.0, {}),
])
def test_parts_of_a_bean(spark, bean, metric, kind, value, labels):
    assert reported(spark, bean) == [(metric, kind, value, OWN | labels)]


@pytest.mark.parametrize("bean", [None, "", "no bean", "a<b", "a<b=1>c"])
def test_other_texts_are_left_out(spark, bean):
    assert reported(spark, bean) == []


def test_own_rules_in_order(spark):
    rules = [NamingRule("Lag", metric="lag", scale=10.0), NamingRule("^a")]
    assert reported(spark, "a<name=Lag><>Value", rules=rules) == [("lag", "GAUGE", 20.0, OWN)]
    assert reported(spark, "a<name=Size><>Value", rules=rules) == [("a_size", "GAUGE", 2.0, OWN)]
    assert reported(spark, "c<name=Size><>Value", rules=rules) == []
