"""Tests for decoding JSON bodies and exposition pages. All payloads, including malformed ones, are synthetic."""

from rackwatt.sources.inventory import read_pod_labels, read_server_map
from rackwatt.sources.item_polls import decode_item_polls, read_item_snapshots
from rackwatt.sources.tables import arrival_column
from tests.rows import make_df, values


def make_payloads_df(spark, table, *bodies, **extra_columns):
    rows = [
        {arrival_column(table): seq, "facility_id": "f", "body": body, **extra_columns}
        for seq, body in enumerate(bodies)
    ]
    return make_df(spark, table, rows)


def test_decoding_requires_a_single_complete_json_object(spark):
    expected_errors = {
        None: "empty",
        " \n": "empty",
        '{"result":[]': "unreadable",
        '{"result":[]} trailing': "unreadable",
        '{"result":[]}]': "unreadable",
        '{"result":[]},{"result":[]}': "unreadable",
        "{'result':[]}": "unreadable",
        '{"result":[NaN]}': "unreadable",
        '[{"result":[]}]': "unreadable",
        '{"result":[],"error":false}': "error",
        '{"result":"[]"}': "incomplete",
        '{"result":[],"result":5}': "incomplete",
        '{"Result":[]}': "incomplete",
        ' {"result":5,"result":[7,null],"error":null}\n': None,
    }
    assert (
        dict(
            values(
                decode_item_polls(
                    make_payloads_df(spark, "item_polls", *expected_errors)
                ),
                "body",
                "error",
            )
        )
        == expected_errors
    )


def test_duplicate_item_uses_last_entry_even_if_invalid(spark):
    body = """{"result":[{"key_":"a","lastclock":"1","lastvalue":"2"},{"key_":"a","lastclock":"3","lastvalue":"1,5"},
        {"key_":"A","lastclock":"+4","lastvalue":"2"},{"lastclock":"1"},
        {"key_":"b","lastclock":"05","lastvalue":"-1"}]}"""
    items = read_item_snapshots(make_payloads_df(spark, "item_polls", body))
    expected = [("A", 2.0, None, False), ("a", None, 3, False), ("b", -1.0, 5, True)]
    assert values(items, "item_key", "value", "clock", "valid") == expected


def test_pod_labels_come_from_last_container_and_persist_across_listings(spark):
    first = '{"containers":[{"podSandboxId":"p","labels":{"a":"1"}},{"podSandboxId":"p","labels":{"b":"2"}}]}'
    second = '{"containers":[{"podSandboxId":"p"},{"podSandboxId":"q","labels":{}},{"podSandboxId":"","labels":{}}]}'
    pods = read_pod_labels(make_payloads_df(spark, "container_listings", first, second))
    assert values(pods, "pod_id", "listing_id", "labels") == [
        ("p", 0, {"b": "2"}),
        ("q", 1, {}),
    ]


def test_server_map_keeps_latest_valid_server_id_per_instance(spark):
    documents = make_payloads_df(
        spark,
        "server_maps",
        '{"a":"1","b":"2"}',
        '{"a":"3","a":null,"b":"4","B":""}',
        '{"a":"5","b',
    )
    assert values(read_server_map(documents), "instance", "server_id", "map_id") == [
        ("a", "1", 0),
        ("b", "4", 1),
    ]
