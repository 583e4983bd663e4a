"""Model registry combining the versions and aliases in the input tables with those published later."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.columns import DEFAULT_LAGS, LAGGED_COLUMNS, WINDOW_FEATURES
from panelcast.operators.aliases import get_current_aliases, get_loadable_aliases
from panelcast.operators.ordering import highest, add_row_number
from panelcast.sources.catalog import ENSEMBLE_SCHEMA, SCHEMAS, read_table
from panelcast.sources.tables import ONE_FILE, Table

SAVED_MODEL_SCHEMA = f"run_id BIGINT, model_name STRING, n_lags INT, feature_names ARRAY<STRING>, settings STRING, {ENSEMBLE_SCHEMA}"
REGISTERED_MODEL_SCHEMA = (
    "run_id BIGINT, model_id BIGINT, version_no INT, created_at TIMESTAMP"
)
ALIAS_CHANGE_SCHEMA = f"{SCHEMAS['model_aliases']}, request_id BIGINT"


class Registry:
    """Combines the read-only ``model_versions`` and ``model_aliases`` tables in ``data_dir`` with the
    models and alias changes published to ``output_dir``."""

    def __init__(self, spark: SparkSession, data_dir: str, output_dir: str):
        self._spark, self._data_dir = spark, data_dir
        per_run_layout = {
            "key": ["run_id"],
            "partition_by": ["run_id"],
            "rows_per_file": ONE_FILE,
        }
        self.saved = Table(
            spark, f"{output_dir}/saved_models", SAVED_MODEL_SCHEMA, **per_run_layout
        )
        self.registered = Table(
            spark, f"{output_dir}/registered_versions", REGISTERED_MODEL_SCHEMA
        )
        self.alias_changes = Table(
            spark, f"{output_dir}/model_aliases", ALIAS_CHANGE_SCHEMA
        )

    def versions(self) -> DataFrame:
        """Return all registered models with their ``n_lags`` and ``run_id`` (null for input models)."""
        defaults = {"run_id": F.lit(None).cast("bigint"), "n_lags": F.lit(DEFAULT_LAGS)}
        input_versions = read_table(
            self._spark, self._data_dir, "model_versions"
        ).withColumns(defaults)
        return (
            input_versions.union(self.published().select(*input_versions.columns))
            if self.registered.exists()
            else input_versions
        )

    def published(self) -> DataFrame:
        """Return the models registered in ``output_dir``, with their run IDs, feature names and settings."""
        return self.registered.read().join(self.saved.read(), "run_id")

    def changes(self, *alias_names: str) -> DataFrame:
        """Return the change history of the given aliases, or of all aliases if none are given."""
        changes = read_table(self._spark, self._data_dir, "model_aliases")
        if self.alias_changes.exists():
            changes = changes.unionByName(self.alias_changes.read().drop("request_id"))
        return (
            changes.filter(F.col("alias_name").isin(*alias_names))
            if alias_names
            else changes
        )

    def resolve(self, *alias_names: str) -> DataFrame:
        """Resolve the given aliases to a version for each model name, keeping only loadable versions."""
        return get_loadable_aliases(
            get_current_aliases(self.changes(*alias_names)), self.versions()
        )

    def save(self, models: DataFrame) -> None:
        """Save fitted models. Requires ``run_id``, ``model_name`` and ``n_lags``; ``settings`` is optional."""
        lag_feature_names = F.transform(
            F.sequence(F.lit(1), "n_lags"),
            lambda lag: F.array(
                *(F.concat(F.lit(f"{name}_"), lag) for name in LAGGED_COLUMNS)
            ),
        )
        feature_names = F.concat(
            F.lit(list(WINDOW_FEATURES)), F.flatten(lag_feature_names)
        )
        settings = (
            F.to_json("settings")
            if "settings" in models.columns
            else F.lit(None).cast("string")
        )
        self.saved.write(
            models.withColumns({"feature_names": feature_names, "settings": settings})
        )

    def register(self, runs: DataFrame) -> None:
        """Register each run's fully saved model as the next version of its model name, ordered by ``turn``.

        Runs that are already registered keep their version.
        """
        latest_versions = (
            self.versions()
            .groupBy("model_name")
            .agg(F.max("version_no").alias("last_version"))
        )
        # Include IDs referenced by aliases so that a dangling alias never resolves to a new model.
        max_model_id = highest(
            self.versions().select("model_id").union(self.changes().select("model_id")),
            "model_id",
        )
        saved_models = self.saved.read().select("run_id", "model_name")
        unregistered = saved_models.join(runs, "run_id").join(
            self.registered.read(), "run_id", "anti"
        )
        ranked = add_row_number(unregistered, ["model_name"], ["turn"], "place").join(
            latest_versions, "model_name", "left"
        )
        version_columns = {
            "model_id": max_model_id + 1 + F.monotonically_increasing_id(),
            "version_no": (F.zeroifnull("last_version") + F.col("place")).cast("int"),
            "created_at": F.current_timestamp(),
        }
        self.registered.write(ranked.withColumns(version_columns))

    def move_alias(self, requests: DataFrame, alias_name: str) -> None:
        """Point an alias to each requested run's model as of ``requested_at``, skipping requests already applied.

        The highest ``change_id`` breaks timestamp ties, so new IDs follow all existing ones, with
        simultaneous requests ordered by ``request_id``.
        """
        max_change_id = highest(self.changes(), "change_id")
        pending = requests.join(self.alias_changes.read(), "request_id", "anti")
        changes = pending.join(
            self.published().select("run_id", "model_name", "model_id"), "run_id"
        ).withColumns(
            {"alias_name": F.lit(alias_name), "set_at": F.col("requested_at")}
        )
        ranked = add_row_number(
            changes, ["alias_name"], ["set_at", "request_id"], "place"
        )
        self.alias_changes.write(
            ranked.withColumn("change_id", max_change_id + F.col("place"))
        )
