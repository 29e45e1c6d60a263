"""The lake: a database of the session catalog in which every table is a view over versioned Parquet data.

What readers see of a table is decided by its view alone. New rows are first written where no view
looks: into a new data table, or into further parts of the old one. One ``CREATE OR REPLACE VIEW`` then
shows them, together with what later merges need to know about the table (its ``State``). A stop at any
point therefore leaves the table as it was before or after a merge, never without a name or half done.

Epidemic data is stored as the text that was delivered, and the view gives each column the type that
all its values share. When a later file widens a type, only the view changes.

Lake tables carry three bookkeeping columns, ``_load_no``, ``_path`` and ``_line``: where each
row was delivered. Merges order rows by them; ``read`` and the profiles leave them out.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Mapping
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.session import checkpoint_root

BOOKKEEPING = ("_load_no", "_path", "_line")
PART = "_part"


class Internal(str):
    """The catalog name of a table that belongs to the lake itself.

    It holds the mark "_x_", which the catalog name of a user's table never does.
    """


DATA_MARK = "_x_data_"
STATUS_TABLE = Internal("lake_x_file_status")
WITHDRAWN_TABLE = Internal("lake_x_withdrawn_loads")
LINES_PREFIX = "lake_x_lines_"
STATE_PROPERTY = "trendlake.state"
_IDENT = re.compile(r"[A-Za-z0-9_]+")


def check_name(name: str | None) -> str:
    """A user-typed table name, lower-cased; only ASCII letters, digits and underscores pass."""
    if not name or not _IDENT.fullmatch(name):
        raise ValueError(f"invalid table name {name!r}: use ASCII letters, digits and underscores")
    return name.lower()


def catalog_name(name: str) -> str:
    """The catalog's name of a table: characters it rejects are written as _x<code>_."""
    if isinstance(name, Internal):
        return str(name)
    return re.sub(r"[^a-z0-9_]|(?<=_)x(?=[0-9a-f]*_)", lambda m: f"_x{ord(m[0]):x}_", name.lower())


def table_name(stored: str) -> str:
    """The table's own name, from its name in the catalog."""
    return re.sub(r"_x([0-9a-f]+)_", lambda m: chr(int(m[1], 16)), stored)


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


@dataclass(frozen=True)
class State:
    """What a table's view shows, and what merges need to know of the table.

    ``data`` is the catalog name of its data table. Merged tables show the parts from ``first`` to
    ``last``; part 0 is a table's only file, as it came. ``files`` were merged so far, the last at
    ``latest`` (load, path) and the second one by load ``second``. ``types`` are those of text
    columns that hold a value. Tables that are only ever replaced have no parts. ``where`` narrows what
    is shown: to a table's share of a data table that several use, or to the loads shown so far.
    """

    data: str
    first: int | None = None
    last: int | None = None
    files: int = 0
    latest: tuple[int, str] | None = None
    second: int | None = None
    types: Mapping[str, str] = field(default_factory=dict)
    where: str | None = None


class Lake:
    """A set of named tables in one catalog database rooted at ``location``."""

    def __init__(self, spark: SparkSession, database: str, location: str | None = None):
        self.spark = spark
        self.database = database
        self.location = location
        loc = f" LOCATION '{location}'" if location else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {_q(database)}{loc}")

    @classmethod
    def fresh(cls, spark: SparkSession, purpose: str = "lake") -> "Lake":
        """A new, empty lake under the session's checkpoint folder."""
        tag = uuid.uuid4().hex[:12]
        return cls(spark, f"{purpose}_{tag}", f"{checkpoint_root(spark)}/{purpose}-{tag}")

    def ident(self, name: str) -> str:
        return f"{_q(self.database)}.{_q(catalog_name(name))}"

    # ------------------------------------------------------------ catalog views

    def remove(self) -> None:
        """Drop the whole lake; for one that this run made for itself."""
        self.spark.sql(f"DROP DATABASE {_q(self.database)} CASCADE")

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self.ident(name))

    def _catalog_names(self) -> list[str]:
        return [r["tableName"] for r in self.spark.sql(f"SHOW TABLES IN {_q(self.database)}").collect() if not r["isTemporary"]]

    def names(self) -> list[str]:
        """User tables of the lake, sorted (data and internal tables left out)."""
        return sorted(table_name(n) for n in self._catalog_names() if "_x_" not in n)

    def state(self, name: str) -> State | None:
        """The state stored with a table's view, or None if there is no such table."""
        if not self.exists(name):
            return None
        text = self.spark.sql(f"SHOW TBLPROPERTIES {self.ident(name)} ('{STATE_PROPERTY}')").first()["value"]
        found = json.loads(text)
        return State(**found | {"latest": tuple(found["latest"]) if found["latest"] else None})

    def data(self, state: State) -> DataFrame:
        """All rows of a table's data table, shown or not.

        The cached file listing is refreshed first: writes made from another session (such as a
        stream's micro-batch) do not invalidate this session's cache.
        """
        ident = self.ident(Internal(state.data))
        self.spark.catalog.refreshTable(ident)
        return self.spark.table(ident)

    def shown(self, state: State) -> DataFrame:
        """The rows that a view of this state shows, as they are stored."""
        rows = self.data(state)
        if state.where:
            rows = rows.where(state.where)
        return rows if state.first is None else rows.where(F.col(PART).between(state.first, state.last)).drop(PART)

    def versions(self, state: State) -> DataFrame:
        """The rows of a merged table's current version and of all earlier ones, with their parts."""
        return self.data(state).where(F.col(PART) <= state.last).where(state.where or "true")

    def stored(self, name: str) -> DataFrame:
        """A table with its bookkeeping columns."""
        self.data(self.state(name))
        return self.spark.table(self.ident(name))

    def read(self, name: str) -> DataFrame:
        """A table as users see it: every column but the bookkeeping ones."""
        df = self.stored(name)
        return df.select(*[F.col(_q(c)) for c in df.columns if c not in BOOKKEEPING])

    def _version(self, state: State, load_no: int) -> tuple[bool, DataFrame]:
        """Whether a merged table was still its only file, as it came, after a load; and its rows then, with their parts."""
        rows = self.versions(state)
        alone = (state.second is None or load_no < state.second) and not rows.where(F.col(PART) == 0).isEmpty()
        return alone, rows.where((F.col(PART) == 0 if alone else F.col(PART) > 0) & (F.col("_load_no") <= load_no))

    def as_of(self, name: str, load_no: int) -> DataFrame:
        """A merged table as it stood after load ``load_no``."""
        state = self.state(name)
        _, rows = self._version(state, load_no)
        return rows.select(*[F.expr(c) for c in self._columns(state, [c for c in rows.columns if c != PART])])

    # ------------------------------------------------------------ writes

    def new_data(self, name: str) -> str:
        """A catalog name for new data of table ``name``."""
        return f"{catalog_name(name)}{DATA_MARK}{uuid.uuid4().hex[:12]}"

    @staticmethod
    def _columns(state: State, columns: list[str]) -> list[str]:
        typed = lambda c: f"try_cast({_q(c)} AS {state.types[c]}) AS {_q(c)}" if state.types.get(c, "string") != "string" else _q(c)
        return [typed(c) for c in columns]

    def publish(self, name: str, state: State, columns: list[str] | None = None) -> None:
        """Show ``state`` as table ``name`` from now on; readers see the old table or the new one."""
        if columns is None:
            columns = [c for c in self.data(state).columns if c != PART]
        conditions = [state.where] if state.where else []
        if state.first is not None:
            conditions.append(f"{PART} BETWEEN {state.first} AND {state.last}")
        where = f" WHERE {' AND '.join(conditions)}" if conditions else ""
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.ident(name)} TBLPROPERTIES ('{STATE_PROPERTY}' = {_literal(json.dumps(asdict(state)))}) AS "
            f"SELECT {', '.join(self._columns(state, columns))} FROM {self.ident(Internal(state.data))}{where}")

    def write_parts(self, data: str, rows: DataFrame) -> None:
        """Write parts (column ``_part``) of a data table, each in place of what an earlier try left of it."""
        ident = self.ident(Internal(data))
        if self.exists(Internal(data)):
            columns = self.spark.table(ident).columns
            rows.select(*[F.col(_q(c)) for c in columns]).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").insertInto(ident)
        else:
            rows.write.format("parquet").option("partitionOverwriteMode", "dynamic").partitionBy(PART).saveAsTable(ident)
        self.spark.catalog.refreshTable(ident)

    def replace(self, name: str, rows: DataFrame) -> None:
        """Publish ``rows`` as table ``name``, replacing it only after the new rows are complete."""
        old = self.state(name)
        state = State(self.new_data(name))
        rows.write.format("parquet").saveAsTable(self.ident(Internal(state.data)))
        self.publish(name, state)
        if old:
            self.drop_unused([old.data])

    def restore(self, name: str, load_no: int) -> None:
        """Make a merged table's version after load ``load_no`` the current one again.

        The files of later loads count as applied, so a refresh does not bring them back.
        """
        old = self.state(name)
        alone, rows = self._version(old, load_no)
        if not alone:  # the table's only file, as it came, stays readable as well
            rows = self.versions(old).where(F.col("_load_no") <= load_no)
        last = rows.agg(F.max(F.struct("_load_no", "_path"))).first()[0]
        state = replace(old, data=self.new_data(name), first=0 if alone else 1, last=0 if alone else old.last,
                        files=1 if alone else old.files, latest=tuple(last or (load_no, "")), second=None if alone else old.second, where=None)
        self.write_parts(state.data, rows)
        self.publish(name, state)
        self.drop_unused([old.data])

    def adopt(self, name: str, other: "Lake") -> None:
        """Replace table ``name`` by the one of another lake, parts and all."""
        old, state = self.state(name), other.state(name)
        mine = replace(state, data=self.new_data(name))
        self.write_parts(mine.data, other.data(state))
        self.publish(name, mine)
        if old:
            self.drop_unused([old.data])

    def replace_per_value(self, rows: DataFrame, column: str, name_of: Callable[[str], str]) -> list[str]:
        """Publish one table per value of ``column``, named ``name_of(value)``; returns the names.

        The rows are written once, partitioned by ``column``, and each table shows its own
        partition. NULL values are not published.
        """
        data = self.new_data(Internal("lake_x_split"))
        self.create_partitioned(Internal(data), rows, column)
        values = sorted(r[0] for r in self.spark.table(self.ident(Internal(data))).select(column).distinct().collect() if r[0] is not None)
        for value in values:
            self.publish(name_of(value), State(data, where=f"{_q(column)} = {_literal(value)}"), rows.columns)
        return [name_of(v) for v in values]

    def create_partitioned(self, name: str, rows: DataFrame, column: str) -> None:
        """Create a new table partitioned by ``column`` (for a run's own staging data)."""
        rows.write.format("parquet").mode("errorifexists").partitionBy(column).saveAsTable(self.ident(name))

    def append(self, name: str, rows: DataFrame) -> None:
        """Add rows to one of the lake's own records, such as the file statuses."""
        state = self.state(name)
        if state is None:
            self.replace(name, rows)
            return
        ident = self.ident(Internal(state.data))
        rows.write.format("parquet").mode("append").saveAsTable(ident)
        self.spark.catalog.refreshTable(ident)

    def drop(self, name: str, if_exists: bool = True) -> bool:
        """Remove a table and its data. Returns whether a table was dropped."""
        name = check_name(name)
        if not self.exists(name):
            if not if_exists:
                raise ValueError(f"table {name!r} does not exist")
            return False
        self.discard(name)
        return True

    def discard(self, name: str) -> None:
        """Remove an existing table of any name and its data."""
        data = self.state(name).data
        self.spark.sql(f"DROP VIEW {self.ident(name)}")
        self.drop_unused([data])

    def drop_unused(self, data: list[str] | None = None) -> None:
        """Drop data tables that no view shows: those given, or all."""
        names = self._catalog_names()
        is_data = lambda n: DATA_MARK in n or n.startswith(LINES_PREFIX)
        unused = set(filter(is_data, names if data is None else data))
        if any(DATA_MARK in n for n in unused):  # no view shows a run's own lines
            unused -= {self.state(Internal(n)).data for n in names if not is_data(n)}
        for n in sorted(unused):
            self.spark.sql(f"DROP TABLE IF EXISTS {self.ident(Internal(n))}")

    def recover(self) -> None:
        """Drop what stopped runs have written and never published."""
        self.drop_unused()

    # ------------------------------------------------------------ reports

    def row_counts(self) -> DataFrame:
        """table_name, row_count for every user table."""
        parts = [self.stored(n).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(n).alias("table_name"), "row_count") for n in self.names()]
        if not parts:
            return self.spark.createDataFrame([], "table_name string, row_count bigint")
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def preview(self, name: str, n: int = 5) -> DataFrame:
        return self.read(name).limit(n)

    def overview(self) -> DataFrame:
        """Per table and column: row_count, column_name, position, data_type, null_count (whole table)."""
        from trendlake.operators.profile import type_name

        parts = []
        for n in self.names():
            df = self.read(n)
            fields = df.schema.fields
            aggs = [F.count(F.lit(1)).alias("__rows")] + [
                F.count_if(F.col(_q(f.name)).isNull()).alias(f"n{i}") for i, f in enumerate(fields)]
            structs = F.array(*[
                F.struct(F.lit(f.name).alias("column_name"), F.lit(i + 1).alias("position"),
                         F.lit(type_name(f.dataType)).alias("data_type"), F.col(f"n{i}").alias("null_count"))
                for i, f in enumerate(fields)])
            parts.append(df.agg(*aggs).select(F.lit(n).alias("table_name"), F.col("__rows").alias("row_count"),
                                              F.explode(structs).alias("c"))
                         .select("table_name", "row_count", "c.*"))
        if not parts:
            return self.spark.createDataFrame(
                [], "table_name string, row_count bigint, column_name string, position int, data_type string, "
                    "null_count bigint")
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def show_samples(self, n: int = 5) -> None:
        """Print ``n`` rows of every table."""
        for name in self.names():
            print(name)
            self.preview(name, n).show(n)
