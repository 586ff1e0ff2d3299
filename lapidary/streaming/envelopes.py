"""Streaming decode of push-delivery envelopes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lapidary.operators.envelopes import decode_envelopes, dedupe_key, open_envelopes
from lapidary.streaming.seen import SeenKeys

ID_PARTS = 16
OUTPUT_COLUMNS = ["delivery_id", "message_id", "publish_time", "reason", "payload"]


def start_envelope_ingest(envelopes: DataFrame, out: str, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    """Decode an envelope stream into ``out/batch=<id>`` Parquet folders, failures with their reason.

    Envelopes repeating a message id count once, as the smallest delivery_id, however far apart they
    arrive: the ids that passed lie in ``<out>-seen``. Each batch rewrites only its own folder, and the
    source offsets are committed after it, so an envelope is acknowledged only once its output is stored.
    """
    keyed = open_envelopes(envelopes).select("delivery_id", "body", "received_ts",
                                             dedupe_key(F.col("message_id")).alias("_key"))
    # Nothing but the id is sure to repeat, so the ledger is parted by the id's hash.
    part = F.pmod(F.xxhash64("_key"), F.lit(ID_PARTS))
    seen = SeenKeys(envelopes.sparkSession, f"{out}-seen", "_key", "delivery_id", part)

    def write(batch: DataFrame, batch_id: int) -> None:
        fresh = seen.first_deliveries(batch, batch_id)
        decoded = decode_envelopes(open_envelopes(fresh.drop("_key")))
        decoded.select(*OUTPUT_COLUMNS).write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    w = keyed.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w
    return w.start()
