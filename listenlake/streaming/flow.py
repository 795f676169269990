"""Production pipelines: app records -> daily files -> raw table -> models or a dashboard."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from listenlake.plans.warehouse import Warehouse
from listenlake.sources.event_files import RawEventTable
from listenlake.sources.location import Location
from listenlake.streaming.figures import DailyDashboard
from listenlake.streaming.ingest import FileIngestion, RecordLanding
from listenlake.streaming.job import DEFAULT_INTERVAL, StreamJob, read_table_stream


class RecordsToWarehouse(RecordLanding):
    """Lands each micro-batch of records, ingests the new files and updates the warehouse models."""

    def __init__(self, warehouse: Warehouse, landing: Location):
        folder = warehouse.root / "streams" / "warehouse"
        super().__init__(folder, landing)
        raw_table = warehouse.raw_events
        self._ingestion = FileIngestion(
            folder, landing, raw_table, then=warehouse.catch_up
        )

    def apply(self, batch_df: DataFrame, token: str) -> None:
        super().apply(batch_df, token)
        self._ingestion.load_new_files()


class RecordsToDashboard:
    """Chains three streaming jobs, decoupled through storage so each can stop independently."""

    def __init__(self, folder: Location):
        landing = folder / "landing"
        self.raw = RawEventTable(folder / "raw" / "raw_event_files")
        self.landing = RecordLanding(folder / "streams" / "land", landing)
        self.ingestion = FileIngestion(folder / "streams" / "ingest", landing, self.raw)
        self.dashboard = DailyDashboard(folder / "streams" / "dashboard")

    def start(
        self, records_df: DataFrame, interval: str = DEFAULT_INTERVAL
    ) -> list[StreamingQuery]:
        """Run all three streams in the background."""
        return [
            job.start(stream_df, interval)
            for job, stream_df in self._stages(records_df)
        ]

    def catch_up(self, records_df: DataFrame) -> None:
        """Process all available records through to the dashboard, blocking until done."""
        for job, stream_df in self._stages(records_df):
            job.catch_up(stream_df)

    def read(self) -> DataFrame:
        return self.dashboard.read()

    def _stages(self, records_df: DataFrame) -> list[tuple[StreamJob, DataFrame]]:
        return [
            (self.landing, records_df),
            (self.ingestion, self.ingestion.triggers()),
            (self.dashboard, read_table_stream(self.raw.location, self.raw.schema)),
        ]
