"""The command-line jobs and the Kafka connector's options, without a broker."""

import pytest

from golden import booking_df, topic_df
from stayaudit import jobs
from stayaudit.plans import publish as publishing
from stayaudit.sources import kafka
from stayaudit.sources.avro import AVRO


def test_offsets_setting_reads_names_and_maps():
    assert jobs._offsets("earliest") == "earliest"
    assert jobs._offsets(' {"hotel-weather": {"0": 5}} ') == {"hotel-weather": {"0": 5}}


def test_missing_setting_stops_the_job(spark):
    with pytest.raises(SystemExit):
        jobs._setting(spark, "spark.audit.bookings.path.unset")
    assert jobs._setting(spark, "spark.audit.kafka.topic.unset", "hotel-weather") == "hotel-weather"


@pytest.mark.parametrize("arguments", [[], ["load"], ["publish"], ["other"]])
def test_usage_without_a_command(arguments):
    with pytest.raises(SystemExit):
        jobs.main(arguments)


class Recorder:
    """Stands in for a reader or writer: keeps the format and the options it is given."""

    def __init__(self, result=None):
        self.options, self.result, self.format_name, self.saved = {}, result, None, 0

    def format(self, name):
        self.format_name = name
        return self

    def option(self, key, value):
        self.options[key] = value
        return self

    def load(self):
        return self.result

    def save(self):
        self.saved += 1


class Session:
    def __init__(self, spark, reader):
        self.read, self.sparkContext = reader, spark.sparkContext


def test_the_topic_is_read_between_two_offsets_without_a_limit(spark):
    reader = Recorder("rows")
    assert kafka.read_topic(Session(spark, reader), "broker:9092", "hotel-weather", {"hotel-weather": {0: 7}}, "latest") == "rows"
    assert reader.format_name == "kafka"
    assert reader.options.pop("minPartitions") == str(spark.sparkContext.defaultParallelism)
    assert reader.options == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "hotel-weather",
        "startingOffsets": '{"hotel-weather": {"0": 7}}',
        "endingOffsets": "latest",
        "failOnDataLoss": "true",
    }


def test_records_are_sent_with_all_producer_settings():
    writer = Recorder()

    class Records:
        write = writer

        def select(self, *columns):
            self.columns = columns
            return self

    records = Records()
    kafka.write_topic(records, "broker:9092")
    assert records.columns == ("topic", "key", "value") and writer.format_name == "kafka" and writer.saved == 1
    assert writer.options == {
        "kafka.bootstrap.servers": "broker:9092",
        "kafka.acks": "all",
        "kafka.retries": "5",
        "kafka.batch.size": "16384",
        "kafka.linger.ms": "1",
        "kafka.buffer.memory": "2147483647",
    }


@pytest.fixture
def settings(spark, tmp_path):
    """Job settings that name folders of this test and a broker that isn't there."""
    booking_df(spark).drop("source_file").write.format(AVRO).save(f"{tmp_path}/in")
    values = {"fs.prefix": f"file://{tmp_path}", "bookings.path": "/in", "export.path": "/out", "kafka.servers": "broker:9092", "kafka.topic": "stays", "offsets.starting": '{"stays": {"0": 2}}'}
    for key, value in values.items():
        spark.conf.set(f"spark.audit.{key}", value)
    yield tmp_path
    for key in values:
        spark.conf.unset(f"spark.audit.{key}")


def test_the_audit_takes_paths_topic_broker_and_offsets_from_its_settings(spark, settings, monkeypatch, capsys):
    asked = []
    monkeypatch.setattr(jobs, "read_topic", lambda spark, *given, **offsets: asked.append((*given, offsets)) or topic_df(spark))
    jobs.audit(spark)
    assert asked == [("broker:9092", "stays", {"starting": {"stays": {"0": 2}}, "ending": "latest"})]
    printed = capsys.readouterr().out
    assert printed.count("== ") == 3 and "Alpha" in printed
    assert {r.report for r in spark.read.parquet(f"{settings}/out_reports").collect()} == {"idle", "country", "city"}
    assert spark.read.format(AVRO).load(f"{settings}/out").count() == 6


def test_loading_sends_every_line_before_the_topic_is_read(spark, settings, monkeypatch, capsys):
    (settings / "lines").mkdir()
    (settings / "lines/a.txt").write_text('{"Id":"4","Country":"GB"}\n\nnot json\n')
    order = []

    def write(records, servers):
        order.append((servers, sorted((r.topic, bytes(r.key), bytes(r.value)) for r in records.collect())))

    monkeypatch.setattr(publishing, "write_topic", write)
    monkeypatch.setattr(jobs, "read_topic", lambda spark, *given, **offsets: order.append("read") or topic_df(spark))
    jobs.load_and_audit(spark, f"{settings}/lines")
    sent = [("stays", b"0", value) for value in (b"", b"not json", b'{"Id":"4","Country":"GB"}')]
    assert order == [("broker:9092", sent), "read"]
    assert "records sent: 3" in capsys.readouterr().out
