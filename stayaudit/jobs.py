"""Command-line jobs: the audit run, the text-to-topic loader, and both in a row.

Settings come from the Spark configuration, so a properties file passed to
``spark-submit --properties-file`` configures a run:

==============================  ================================================
``spark.audit.fs.prefix``       filesystem URI prefixed to the two paths below
``spark.audit.bookings.path``   folder of Avro booking files
``spark.audit.export.path``     export folder, replaced by each run
``spark.audit.offsets.starting`` ``earliest``, ``latest`` or a JSON offset map
``spark.audit.kafka.servers``   Kafka bootstrap servers
``spark.audit.kafka.topic``     hotel-weather topic (default ``hotel-weather``)
``spark.audit.reports.path``    where the reports table is written (default:
                                ``<export folder>_reports``)
==============================  ================================================

Usage::

    spark-submit --packages org.apache.spark:spark-sql-kafka-0-10_2.13:4.1.2 \\
        --properties-file audit.conf run_job.py audit
    spark-submit ... run_job.py publish <text folder>
    spark-submit ... run_job.py load <text folder>      # publish, then audit
"""

from __future__ import annotations

import json
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .plans.audit import publish_and_audit, run_audit
from .plans.publish import DEFAULT_TOPIC, publish, topic_records
from .sources.avro import read_booking_folder
from .sources.kafka import read_topic
from .sources.text import read_lines


def _setting(spark: SparkSession, key: str, default: str | None = None) -> str:
    value = spark.conf.get(key, None) or spark.sparkContext.getConf().get(key, default)
    if value is None:
        raise SystemExit(f"missing job setting {key}")
    return value


def _offsets(text: str):
    text = text.strip()
    return json.loads(text) if text.startswith("{") else text


def _topic(spark: SparkSession) -> tuple[str, str]:
    return _setting(spark, "spark.audit.kafka.servers"), _setting(spark, "spark.audit.kafka.topic", DEFAULT_TOPIC)


def _records(spark: SparkSession) -> DataFrame:
    """The topic from the offsets in the settings up to its end as it is now."""
    servers, topic = _topic(spark)
    return read_topic(spark, servers, topic, starting=_offsets(_setting(spark, "spark.audit.offsets.starting", "earliest")), ending="latest")


def _audit_inputs(spark: SparkSession) -> dict:
    """Bookings, export folder and reports folder as the settings name them."""
    prefix = _setting(spark, "spark.audit.fs.prefix", "")
    export_path = prefix + _setting(spark, "spark.audit.export.path")
    return {
        "bookings": read_booking_folder(spark, prefix + _setting(spark, "spark.audit.bookings.path")),
        "export_path": export_path,
        "reports_path": _setting(spark, "spark.audit.reports.path", export_path.rstrip("/") + "_reports"),
    }


def audit(spark: SparkSession) -> None:
    run_audit(spark, records=_records(spark), **_audit_inputs(spark), out=sys.stdout)


def _send(spark: SparkSession, records: DataFrame) -> int:
    sent = publish(records, servers=_topic(spark)[0])
    print(f"records sent: {sent}")
    return sent


def publish_folder(spark: SparkSession, folder: str) -> None:
    _send(spark, topic_records(read_lines(spark, folder), _topic(spark)[1]))


def load_and_audit(spark: SparkSession, folder: str) -> None:
    """Publish a folder's lines and audit the bookings against the topic as it is afterwards."""
    send = lambda records: _send(spark, records.withColumn("topic", F.lit(_topic(spark)[1])))
    publish_and_audit(spark, read_lines(spark, folder), send=send, read=lambda: _records(spark), **_audit_inputs(spark), out=sys.stdout)


def main(argv: list[str] | None = None) -> None:
    argv = list(sys.argv[1:] if argv is None else argv)
    if argv[:1] != ["audit"] and (len(argv) != 2 or argv[0] not in ("publish", "load")):
        raise SystemExit("usage: run_job.py audit | publish <text folder> | load <text folder>")
    from .session import build_session

    spark = build_session(app_name=f"stayaudit-{argv[0]}")
    {"audit": audit, "publish": publish_folder, "load": load_and_audit}[argv[0]](spark, *argv[1:])


if __name__ == "__main__":
    main()
