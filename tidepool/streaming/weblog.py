"""Streaming hot URLs: top 3 URLs of every 10-minute window sliding by 5 seconds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidepool.operators.ranking import top_n
from tidepool.sources.access_log import access_log_outputs
from tidepool.streaming.marketing import start_sliding_counts_stream


def start_hot_urls_stream(lines: DataFrame, output: str, checkpoint: str, n: int = 3,
                          delay_s: float = 60.0) -> StreamingQuery:
    """Parse raw log lines as they arrive, count URLs per window through closed panes
    (disorder of ``delay_s`` tolerated), and rank each window once it is final."""
    requests = access_log_outputs(lines)["main"]

    def rank(windows: DataFrame) -> DataFrame:
        return top_n(windows, ["window_end"], [F.col("cnt").desc(), F.col("url").asc()], n) \
            .select("window_end", "rnk", "url", "cnt")
    return start_sliding_counts_stream(requests, 600, 5, ["url"], output, checkpoint,
                                       delay_s=delay_s, finish=rank)
