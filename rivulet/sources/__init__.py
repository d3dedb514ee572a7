"""Reading topic logs and writing topic folders."""

from rivulet.sources.topics import log_path, read_log, read_topics, one_per_record, stream_log
from rivulet.sources.kafka import from_kafka_rows, to_kafka_rows, read_kafka, write_kafka

__all__ = ["log_path", "read_log", "read_topics", "one_per_record", "stream_log",
           
           "from_kafka_rows", "to_kafka_rows", "read_kafka", "write_kafka"]
