"""Message encoding, decoding and transport tests. Payloads are synthetic, some deliberately corrupt."""

import json
import random
from decimal import Decimal
from unittest.mock import Mock, call, patch

import pytest

from tests.odd_feed import EDGE_CASE_PAYLOADS
from tests.support import (
    assert_same_rows,
    create_df,
    to_utc_datetime,
    collect_rows,
    read_dataset_rows,
    wait_until,
)
from tickboard.operators import messages
from tickboard.plans import topic as plans
from tickboard.schemas import BOARD, TICK, TOPIC_RECORD
from tickboard.sources.topics import FolderTopic, KafkaTopic, open_topic
from tickboard.streaming.publisher import BoardPublisher


def reference_decode(payload):
    def reject_constant(name):
        raise ValueError(name)

    try:
        body = json.loads(
            payload.decode(), parse_constant=reject_constant, parse_int=float
        )
    except (AttributeError, ValueError):
        body = None
    if not isinstance(body, dict):
        return "bad_json", None, None, None
    fields = [body.get(name) for name in ("ccy_couple", "rate", "change")]
    if list(map(type, fields)) != [str, float, str]:
        return "bad_fields", None, None, None
    return "ok", *fields


def generate_mutated_payloads(count):
    rng = random.Random(0)
    seed_payloads = [
        b'{"ccy_couple": "AAABBB", "rate": 10.25, "change": "-0.125%"}',
        b'{"ccy_couple":"\xef\xbc\xa1\\n\\u00e9","rate":-1.0E-5,"change":"N/A"}',
        b'{"rate": 0, "x": [1, {"y": "\\t", "y": null}], "change": "", "ccy_couple": "A"}',
    ]
    tokens = [bytes([byte]) for byte in b'{}[]",:\\ \t\n\x00\x7f\xff0.e-+/']
    tokens += [b"", b"NaN", b"true"]
    for _ in range(count):
        payload = rng.choice(seed_payloads)
        index = rng.randrange(len(payload) + 1)
        yield payload[:index] + rng.choice(tokens) + payload[
            index + rng.choice([0, 0, 1, 5]) :
        ]


def test_decode_matches_strict_json_parser(spark):
    payloads = [
        *EDGE_CASE_PAYLOADS,
        *generate_mutated_payloads(20_000),
        b'{"ccy_couple": "A", "rate": NaN, "change": ""}',
        b'{"ccy_couple": "A", "rate": 1, "rate": 2, "change": ""}',
        b'{"ccy_couple": "A", "rate": 123456789012345678901234567890123456789012, "change": ""}',
        b'\xef\xbb\xbf{"ccy_couple": "A", "rate": 1, "change": ""}',
    ]
    records = [(n, to_utc_datetime(0), payload) for n, payload in enumerate(payloads)]
    decoded_df = messages.decode(create_df(spark, records + records[:9], TOPIC_RECORD))
    expected = [
        (n, payload, *reference_decode(payload)) for n, payload in enumerate(payloads)
    ]
    assert_same_rows(decoded_df.drop("sent_at"), expected, tolerance=0)


def test_tick_encoding_preserves_precision_and_nulls(spark, data_dir):
    published = collect_rows(plans.json_encode_ticks(spark, data_dir))
    source_rows = read_dataset_rows(data_dir, "ticks")
    expected = [
        (*row[:3], None if row[3] is None else float(row[3])) for row in source_rows
    ]
    assert_same_rows([row[:4] for row in published], expected, tolerance=0)
    assert all(json.loads(row[4]) == dict(zip(TICK.names, row)) for row in published)


def test_every_poll_publishes_every_board_row(spark, data_dir):
    published = collect_rows(plans.board_publish_job(spark, data_dir))
    board_rows = read_dataset_rows(data_dir, "minute_board")
    expected = [
        (n, pair, float(rate), change)
        for n in (1, 2, 3)
        for pair, rate, change in board_rows
    ]
    assert_same_rows([row[:4] for row in published], expected, tolerance=0)
    assert all(
        json.loads(row[4]) == dict(zip(BOARD.names, row[1:])) for row in published
    )


def test_restarted_publisher_appends_to_log_in_poll_order(spark, tmp_path):
    for change in ("first", None, "second", "third"):
        board_df = create_df(
            spark, [(pair, Decimal(1), change) for pair in "ABC" if change], BOARD
        )
        topic = FolderTopic(spark, str(tmp_path))
        topic.publish(messages.encode(board_df.repartition(3), key="ccy_couple"))
    records = sorted(collect_rows(topic.read()))
    assert len({offset for offset, *_ in records}) == 9
    changes = [json.loads(payload)["change"] for _, _, payload, _ in records]
    assert changes == ["first"] * 3 + ["second"] * 3 + ["third"] * 3


def test_polling_continues_after_failure(spark, tmp_path):
    polls = []
    topic = FolderTopic(spark, str(tmp_path))

    def read_flaky_board():
        polls.append(len(polls) + 1)
        if polls[-1] == 2:
            raise OSError("the board is away")
        return create_df(spark, [("A", Decimal(polls[-1]), "0.000%")], BOARD)

    query = BoardPublisher(spark, read_flaky_board, topic).start("100 milliseconds")
    try:
        wait_until(lambda: len(polls) > 3)
    finally:
        query.stop()
    rates = [json.loads(row[2])["rate"] for row in sorted(collect_rows(topic.read()))]
    assert rates[:2] == [1, 3]


def test_kafka_offsets_stay_unique_and_ordered_across_partitions(spark):
    # The broker address is a placeholder; no connection is made.
    topic = open_topic(spark, "kafka://broker.invalid:9092/rates?partitions=3")
    assert isinstance(topic, KafkaTopic)
    schema = "value binary, partition int, offset bigint, timestamp timestamp"
    partition_offsets = [(0, 5), (2, 5), (0, 6)]
    kafka_df = spark.createDataFrame(
        [(b"x", *position, to_utc_datetime(0)) for position in partition_offsets],
        schema,
    )
    assert_same_rows(
        topic.as_records(kafka_df),
        [(n, to_utc_datetime(0), b"x") for n in (15, 17, 18)],
    )
    with pytest.raises(Exception, match="more than 1 partitions"):
        KafkaTopic(spark, "broker.invalid:9092").as_records(kafka_df).collect()


def test_kafka_connector_receives_expected_schema_and_options(spark):
    # The broker address is a placeholder; the connector is mocked, so no connection is made.
    topic = open_topic(
        spark, "kafka://broker.invalid:9092/rates?kafka.security.protocol=SSL"
    )
    options = {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "kafka.security.protocol": "SSL",
    }
    encoded_df = messages.encode(create_df(spark, [], BOARD), "ccy_couple")
    writer = Mock()
    reader = Mock()
    with patch.object(
        type(encoded_df), "write", property(lambda df: writer(df.dtypes))
    ):
        topic.publish(encoded_df)
    write_call = call([("key", "string"), ("value", "binary")]).format("kafka")
    assert (
        writer.mock_calls
        == write_call.options(**options, topic="rates").save().call_list()
    )

    with patch.object(type(spark), "readStream", reader):
        for from_newest, starting_offsets in ((True, "latest"), (False, "earliest")):
            topic.subscribe("unused", from_newest)
            source_call = call.format("kafka").options(**options)
            load_call = source_call.load(
                subscribe="rates", startingOffsets=starting_offsets
            )
            reader.assert_has_calls(load_call.call_list())


def test_stopping_mid_poll_does_not_log_failure(spark, tmp_path, caplog):
    polls = []

    def block_until_interrupted():
        polls.append(1)
        wait_until(lambda: not query.isActive)
        raise InterruptedError

    publisher = BoardPublisher(
        spark, block_until_interrupted, FolderTopic(spark, str(tmp_path))
    )
    query = publisher.start("100 milliseconds")
    wait_until(lambda: polls)
    query.stop()
    assert "poll failed" not in caplog.text
