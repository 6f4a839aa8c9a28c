"""Reader for the input tables in a data directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from feedgauge.sources import schemas


@dataclass(frozen=True)
class TableReader:
    """Reads input tables stored under `folder`, each as a Parquet file or directory named `<table>.parquet`.

    Schemas are validated on read.
    """

    spark: SparkSession
    folder: str

    def path(self, table_name: str) -> str:
        """Return the path of a table."""
        return f"{self.folder}/{table_name}.parquet"

    def feed_actions(self) -> DataFrame:
        """Read feed events, one row per action. There is no primary key: duplicate rows are separate actions."""
        return schemas.conform_feed_actions(self._open("feed_actions"))

    def message_actions(self) -> DataFrame:
        """Read message events, one row per message sent, with the recipient as `receiver_id`."""
        return schemas.conform_message_actions(self._open("message_actions"))

    def app_users(self) -> DataFrame:
        """Read the user dimension table, one row per user."""
        return self._checked("app_users", schemas.APP_USERS)

    def job_runs(self) -> DataFrame:
        """Read the scheduler log, one row per attempt."""
        return self._checked("job_runs", schemas.JOB_RUNS)

    def alert_rules(self) -> DataFrame:
        """Read the manually maintained alert settings, one row per rule."""
        return self._checked("alert_rules", schemas.ALERT_RULES)

    def incident_labels(self) -> DataFrame:
        """Read the incidents recorded by on-call engineers."""
        return self._checked("incident_labels", schemas.INCIDENT_LABELS)

    def _checked(self, table_name: str, schema: schemas.Schema) -> DataFrame:
        return schemas.conform_to_schema(self._open(table_name), schema, table_name)

    def _open(self, table_name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(table_name))
