"""Run configuration for streaming queries."""

from dataclasses import dataclass, replace

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint location and trigger settings for a streaming query.

    ``checkpoint`` must be durable and unique to one query; restarting with it resumes that query. By default the
    query runs until stopped, triggering a micro-batch every ``interval``. With ``until_drained`` it uses the
    ``availableNow`` trigger and stops after processing the data available at startup.
    """

    checkpoint: str
    until_drained: bool = False
    interval: str = "0 seconds"

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"availableNow": True}
            if self.until_drained
            else {"processingTime": self.interval}
        )
        return (
            writer.option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .start()
        )

    def branch(self, name: str) -> "StreamRun":
        """Return a copy with its own checkpoint subfolder, for one query of a multi-query job."""
        return replace(self, checkpoint=f"{self.checkpoint}/{name}")


def available_now_run(folder: str) -> StreamRun:
    """Return a run that checkpoints under ``folder`` and stops after processing all available input."""
    return StreamRun(f"{folder}/checkpoint", until_drained=True)
