"""Build models and materialise them in a warehouse."""

import json
import logging
from collections.abc import Callable, Iterable
from dataclasses import replace
from functools import partial, reduce
from operator import or_
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from kerbside.operators.frames import union_all
from kerbside.plans.models import REALTIME_STAGING, Model, declare_models, everything
from kerbside.session import run_concurrently
from kerbside.settings import Mode, Settings
from kerbside.sources.storage import pin
from kerbside.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class BuildError(Exception):
    """Raised when a strict build has rejected rows or failed data quality checks.

    Attributes:
        reasons: Failure messages keyed by model name.
    """

    def __init__(self, reasons: dict[str, str]) -> None:
        super().__init__(
            "; ".join(f"{name}: {reason}" for name, reason in sorted(reasons.items()))
        )
        self.reasons = reasons


class Build:
    """A single run of the model dependency graph.

    ``write`` overwrites tables in the warehouse, along with ``rejects/<name>`` for a model's
    rejected rows and ``checks/<name>`` for its check results. ``build[name]`` returns a model's
    DataFrame: read from the warehouse if the table exists and was built with the same settings,
    and otherwise computed from its inputs. This lets a refresh reuse the stored timetable, while
    an ad hoc query can run without any materialised tables.
    """

    def __init__(
        self,
        sources: Warehouse,
        warehouse: Warehouse,
        settings: Settings,
        realtime: Warehouse | None = None,
    ) -> None:
        """Pass ``realtime`` if the raw ``rt_`` tables are stored separately from ``sources``."""
        self.spark = sources.spark
        self.sources = sources
        self.realtime = realtime or sources
        self.warehouse = warehouse
        self.settings = settings
        self.models = declare_models(self.realtime, settings)
        self._targets: set[str] = set()
        self._derived: set[str] = set()
        self._outcomes: dict[str, DataFrame | Exception] = {}
        self._locks = {name: Lock() for name in self.models}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self.models:
            return (self.realtime if name.startswith("rt_") else self.sources).read(
                name
            )
        with self._locks[name]:
            if name not in self._outcomes:
                try:
                    self._outcomes[name] = self._produce(self.models[name])
                except Exception as error:
                    # Cache the exception so downstream models don't retry the same work.
                    self._outcomes[name] = error
        result = self._outcomes[name]
        if isinstance(result, Exception):
            raise result
        return result

    def frames(self, *names: str) -> list[DataFrame]:
        """Resolve the named models or raw tables concurrently and return their DataFrames."""
        return run_concurrently(
            self.spark, *(partial(self.__getitem__, name) for name in names)
        )

    def stored(
        self, name: str, subset: Callable[[DataFrame], DataFrame] = everything
    ) -> DataFrame:
        """Return a subset of a model, using a scratch table if the model isn't materialised."""
        df = subset(self[name])
        return pin(df) if name in self._derived else df

    def share(self, name: str, *columns: str) -> None:
        """Materialise a model once for reuse by subsequent reads, until the next ``write``.

        If ``columns`` is given, other columns are pruned, so it must cover all downstream needs.
        """
        self._outcomes[name] = self.stored(
            name, lambda df: df.select(*(columns or ["*"]))
        )
        self._derived.discard(name)

    def derive(self, name: str, **options: object) -> None:
        """Apply a model's transform with options and use that result until the next ``write``."""
        model = self.models[name]
        self._outcomes[name] = model.transform(*self._inputs(model), **options)
        self._derived.add(name)

    def write(self, *names: str) -> None:
        """Overwrite the named tables in dependency order.

        In strict mode, a model with rejected rows isn't written, and either rejected rows or a
        failed check block downstream models. All other tables finish before ``BuildError`` is
        raised.
        """
        self._targets = {self.models[name].name for name in names}
        self._outcomes.clear()
        self._derived.clear()
        failures = run_concurrently(
            self.spark, *(partial(self._finish, name) for name in names)
        )
        if reasons := {
            name: reason for failure in failures for name, reason in failure.items()
        }:
            raise BuildError(reasons)

    def screened(self, name: str) -> DataFrame:
        """Quarantine a model's rejected rows and return its DataFrame without writing its table."""
        model = self.models[name]
        self._set_aside(model, self.frames(*model.inputs))
        return self[name]

    def check_results(self, *names: str, columns_only: bool = False) -> DataFrame:
        """Run the named models' data quality checks, optionally only the column-level ones."""
        return union_all(
            self._checked(self.models[name], df, columns_only)
            for name, df in zip(names, self.frames(*names), strict=True)
        )

    def _finish(self, name: str) -> dict[str, str]:
        try:
            table_df = self[name]
        except BuildError as error:
            return error.reasons
        if not self.settings.strict:
            self._record_checks(self.models[name], table_df)
        return {}

    def _parameters(self, name: str) -> dict[str, object]:
        """Return the settings that affect a model's output, including those of upstream models."""
        if name not in self.models:
            return {}
        model = self.models[name]
        return reduce(or_, map(self._parameters, model.inputs), model.parameters)

    def _stamp(self, model: Model) -> str:
        parameters = self._parameters(model.name)
        return json.dumps(parameters, default=str, sort_keys=True) if parameters else ""

    def _inputs(self, model: Model) -> list[DataFrame]:
        if model.rereads:
            return [self.stored(name, model.rereads) for name in model.inputs]
        return self.frames(*model.inputs)

    def _produce(self, model: Model) -> DataFrame:
        if model.name in self._targets:
            write = (
                self._write_strictly if self.settings.strict else self._write_leniently
            )
            return write(model, self._inputs(model))
        if self.warehouse.stamp(model.name) == self._stamp(model):
            return self.warehouse.read(model.name)
        inputs = self._inputs(model)
        if self.settings.strict:
            self._set_aside(model, inputs)
        if model.pinned:
            return pin(model.transform(*inputs))
        self._derived.add(model.name)
        return model.transform(*inputs)

    def _write_leniently(self, model: Model, inputs: list[DataFrame]) -> DataFrame:
        table_df, _ = run_concurrently(
            self.spark,
            partial(self._replace, model, inputs),
            partial(self._set_aside, model, inputs),
        )
        return table_df

    def _write_strictly(self, model: Model, inputs: list[DataFrame]) -> DataFrame:
        self._set_aside(model, inputs)
        table_df = self._replace(model, inputs)
        results_df = self._record_checks(model, table_df)
        if results_df is not None and (
            failures := results_df.filter("NOT passed").collect()
        ):
            failed_checks = ", ".join(
                f"{row.check_name}({row.column_name})" for row in failures
            )
            raise BuildError({model.name: f"failed {failed_checks}"})
        return table_df

    def _replace(self, model: Model, inputs: list[DataFrame]) -> DataFrame:
        range_options = {"ranged_by": model.ranged_by} if model.ranged_by else {}
        df = model.transform(*inputs, **range_options)
        table_df = self.warehouse.replace(
            model.name, df, model.layout, self._stamp(model)
        )
        log.info("replaced %s", model.name)
        return table_df

    def _set_aside(self, model: Model, inputs: list[DataFrame]) -> None:
        if model.rejects is None:
            return
        rejected_df = self.warehouse.replace(
            f"rejects/{model.name}", model.rejects(*inputs)
        )
        if self.settings.strict and (count := rejected_df.count()):
            raise BuildError(
                {model.name: f"{count} unreadable rows, see rejects/{model.name}"}
            )

    def _record_checks(self, model: Model, df: DataFrame) -> DataFrame | None:
        if not model.checks:
            return None
        return self.warehouse.replace(f"checks/{model.name}", self._checked(model, df))

    @staticmethod
    def _checked(model: Model, df: DataFrame, columns_only: bool = False) -> DataFrame:
        checks = [model.column_checks] if columns_only else model.checks
        results_df = union_all(check(df) for check in checks)
        return results_df.select(lit(model.name).alias("model"), "*")


def count_table_rows(warehouse: Warehouse, names: Iterable[str]) -> DataFrame:
    """Return the row count of each named table."""
    return union_all(
        warehouse.read(name).agg(
            lit(name).alias("table_name"), F.count("*").alias("row_count")
        )
        for name in names
    )


def build_warehouse(
    sources: Warehouse, warehouse: Warehouse, settings: Settings
) -> DataFrame:
    """Rebuild all staging tables, dimensions, facts and marts, and return their row counts."""
    build = Build(sources, warehouse, settings)
    names = [name for name, model in build.models.items() if model.published]
    build.write(*names)
    return count_table_rows(warehouse, names)


def refresh_live(
    sources: Warehouse,
    warehouse: Warehouse,
    settings: Settings,
    realtime: Warehouse | None = None,
) -> DataFrame:
    """Rebuild the realtime tables and return the delay propagation mart.

    Uses updates fetched since yesterday in local time. The tables are fully overwritten, so dates
    outside that window are dropped.
    """
    build = Build(sources, warehouse, replace(settings, mode=Mode.LIVE), realtime)
    build.write(
        REALTIME_STAGING[Mode.LIVE], "fact_rt_updates", "mart_delay_propagation"
    )
    return build["mart_delay_propagation"]
