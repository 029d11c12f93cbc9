import json
import uuid

from pyspark.sql import functions as F

from payrecon.operators import parse
from payrecon.schemas import PAYMENT_FIELDS, SETTLEMENT_FIELDS
from payrecon.sources import tables
from payrecon.sources.files import export_csv, read_csv_folder
from payrecon.sources.topic import encode_keyed_json, kafka_options
from payrecon.streaming import dedup as streaming_dedup
from tests.rows import messages, payload


def test_csv_export_round_trip_keeps_quotes_commas_breaks_and_blanks(spark):
    rows = [("T1", "R1", " 88.10", "SETTLED", "2024-03-01", "2024-03-01T10:00:00+05:30"),
            ("T2", None, "1,204.50", 'say "hi"', "", "line\nbreak"),
            (" T3", "R3", "INVALID_AMOUNT", None, "2024/03/07", "NOT_A_TIME "),
            (" T3", "R3", "INVALID_AMOUNT", None, "2024/03/07", "NOT_A_TIME ")]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in SETTLEMENT_FIELDS))
    path = f"{tables.new_workspace(spark, 'test-csv')}/out"
    export_csv(df.repartition(2), path, SETTLEMENT_FIELDS)
    back = sorted(tuple(r) for r in read_csv_folder(spark, path, SETTLEMENT_FIELDS).collect())
    want = sorted(tuple(None if v == "" else v for v in r) for r in rows)
    assert back == want
    for name in spark.sparkContext.wholeTextFiles(path + "/*.csv").keys().collect():
        first_line = spark.read.text(name).first()
        assert first_line is None or first_line.value == ",".join(SETTLEMENT_FIELDS)


def test_keyed_json_round_trip_writes_nulls(spark):
    values = [payload(txn_id=" Tü 1", payer="ZÖE@QPAY", code=None), "{broken"]
    parsed = parse.parse_payments(messages(spark, values))
    out = encode_keyed_json(parsed, "txn_id", PAYMENT_FIELDS).collect()
    docs = [json.loads(bytes(r.value).decode()) for r in out]
    assert all(set(d) == set(PAYMENT_FIELDS) for d in docs)
    by_key = {None if r.key is None else bytes(r.key).decode(): d for r, d in zip(out, docs)}
    assert by_key[" Tü 1"]["npci_response_code"] is None and by_key[" Tü 1"]["payer_vpa"] == "ZÖE@QPAY"
    assert all(v is None for v in by_key[None].values())
    back = spark.createDataFrame([(bytes(r.value).decode(),) for r in out], "value string")
    reparsed = back.select(F.json_tuple("value", *PAYMENT_FIELDS).alias(*PAYMENT_FIELDS)).collect()
    original = parsed.select(*PAYMENT_FIELDS).collect()
    assert sorted(map(tuple, reparsed), key=str) == sorted(map(tuple, original), key=str)


def test_kafka_options_subscribe_from_earliest():
    opts = kafka_options("broker:9093", "payments", "user", "secret")  # made-up credentials for the test
    assert opts["startingOffsets"] == "earliest" and opts["subscribe"] == "payments"
    assert opts["kafka.sasl.mechanism"] == "SCRAM-SHA-256" and opts["kafka.security.protocol"] == "SASL_SSL"


def test_create_once_keeps_the_first_version(spark):
    path = f"{tables.new_workspace(spark, 'test-once')}/t-{uuid.uuid4().hex[:6]}"
    assert tables.create_once(spark.range(3), path)
    assert not tables.create_once(spark.range(10), path)
    assert tables.read_table(spark, path).count() == 3


def test_micro_batches_are_packed_tightly(spark):
    path = f"{tables.new_workspace(spark, 'test-packed')}/silver"
    rows = spark.sql("SELECT id % 3 AS id, timestamp_seconds(1706608800 + id) AS at, id AS n FROM range(9)")
    streaming_dedup.append_first_arrivals(rows, path, "q/b0", "id", "at", 1200, ["n"])
    assert all(".zstd." in name for name in spark.read.parquet(f"{path}/q/b0").inputFiles())
