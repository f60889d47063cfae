"""Tables kept in parts, so that one source can be replaced, taken back or erased alone.

Every load writes its rows to a managed table of its own, partitioned by batch and
source.  The public name is a view over the parts that count now.  Replacing the view is
one catalog step: readers find a load whole or not at all, no file moves, and readers that
began earlier finish on the files they know.

The view's own properties record which parts it shows and what each load put in place of
what, so the record changes in the same step as the rows.  Parts that no view shows stay
until :meth:`PartedTable.clean_up`, and loads can be undone until then.

One writer at a time: two that publish the same table at once would lose one's change.
"""

from __future__ import annotations

import hashlib
import json
import time
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import astuple, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ridelake.operators.rows import union_all
from ridelake.session import new_token
from ridelake.sinks.tables import (
    TableExistsError,
    ensure_namespace,
    quote,
    read_table,
    set_properties,
    split_name,
    table_exists,
    table_properties,
)

STATE_PROPERTY = "ridelake.parts"
#: Metastores store property values of up to 4,000 characters.
PROPERTY_CHARS = 3500
FINISHED, BEGUN = "ridelake.finished", "ridelake.begun"
#: Unpublished rows may belong to a load that still runs; after a day they count as abandoned.
ABANDONED_AFTER_SECONDS = 86_400
STREAM = "stream_"


class UnknownLoadError(LookupError):
    """Raised when a load to undo was never made, or its predecessors were cleaned up."""


@dataclass(frozen=True, order=True)
class Part:
    """The rows of one source in batches ``first`` to ``last`` of a load's table."""

    table: str
    source: int
    first: int = 0
    last: int = 0


@dataclass(frozen=True)
class Load:
    """What one load put in place of what; ``old`` is None once that was cleaned up."""

    name: str
    new: list[Part]
    old: list[Part] | None
    undone: bool = False


@dataclass
class State:
    parts: list[Part] = field(default_factory=list)
    loads: list[Load] = field(default_factory=list)
    #: The last published batch of every stream.
    streams: dict[str, int] = field(default_factory=dict)

    def sources(self) -> list[int]:
        return sorted({p.source for p in self.parts})

    def text(self) -> str:
        loads = [[x.name, _plain(x.new), None if x.old is None else _plain(x.old), x.undone] for x in self.loads]
        return json.dumps([_plain(self.parts), loads, self.streams], separators=(",", ":"))

    @classmethod
    def of(cls, text: str) -> State:
        parts, loads, streams = json.loads(text)
        known = [Load(name, _parts(new), None if old is None else _parts(old), undone) for name, new, old, undone in loads]
        return cls(_parts(parts), known, streams)


def _plain(parts: Iterable[Part]) -> list[list]:
    return [list(astuple(p)) for p in parts]


def _parts(plain: Iterable[list]) -> list[Part]:
    return [Part(*p) for p in plain]


def short_name(load_id: str) -> str:
    """A load's id as it stands in table names."""
    return hashlib.sha256(load_id.encode()).hexdigest()[:12]


class PartedTable:
    """A view ``name`` of the columns ``shown`` over parts that hold all columns of ``schema``.

    ``schema`` includes ``source_id``, by which rows are parted.
    """

    def __init__(self, spark: SparkSession, name: str, schema: StructType, shown: Sequence[str], fmt: str = "parquet"):
        self.spark, self.name, self.schema, self.shown, self.fmt = spark, name, schema, list(shown), fmt
        self.namespace, self.base = split_name(name)

    # What the table holds

    def exists(self) -> bool:
        return table_exists(self.spark, self.name)

    def state(self) -> State:
        """The record behind the view; a plain table of this name is an error and stays as it is."""
        if not self.exists():
            return State()
        properties = table_properties(self.spark, self.name)
        pieces = [properties[k] for k in sorted(properties) if k.startswith(STATE_PROPERTY)]
        if not pieces:
            raise TableExistsError(f"{self.name} is a table that no load of this lakehouse wrote")
        return State.of("".join(pieces))

    def has_load(self, load_id: str, state: State | None = None) -> set[int]:
        """The sources that this load has brought already."""
        loads = (state or self.state()).loads
        return {p.source for x in loads if x.name == short_name(load_id) for p in x.new}

    def brought(self, load_id: str) -> list[Part]:
        """What this load brought and no later one replaced."""
        state = self.state()
        return [p for x in state.loads if x.name == short_name(load_id) for p in x.new if p in state.parts]

    def rows(self, parts: Sequence[Part] | None = None) -> DataFrame:
        """Rows of ``parts`` (all that count now if not given) with every stored column."""
        parts = self.state().parts if parts is None else parts
        return self.spark.sql(self._query(parts, self.schema.names))

    def held(self) -> DataFrame:
        """Rows of all loads still stored; ``current`` tells those that the view shows."""
        shown, frames = self.state().parts, [self.rows([]).withColumn("current", F.lit(False))]
        for table in self.tables():
            current = F.lit(False)
            for p in shown:
                if p.table == table:
                    current |= (F.col("source_id") == p.source) & F.col("batch").between(p.first, p.last)
            stored = read_table(self.spark, f"{self.namespace}.{table}")
            frames.append(stored.select(*self.schema.names, current.alias("current")))
        return union_all(frames)

    # Writing

    def _full(self, table: str) -> str:
        return quote(f"{self.namespace}.{table}")

    def begin(self, table: str) -> None:
        """Make the empty managed table that takes a load's rows, unless it is there."""
        ensure_namespace(self.spark, self.namespace)
        columns = [f for f in self.schema.fields if f.name != "source_id"]
        ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in columns)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._full(table)} ({ddl}, batch INT, source_id INT) "
            f"USING {self.fmt} PARTITIONED BY (batch, source_id) TBLPROPERTIES ('{BEGUN}' = '{int(time.time())}')"
        )

    def insert(self, rows: DataFrame, table: str, batch: int = 0) -> list[Part]:
        """Write ``rows`` as one batch of a load's table, in place of an earlier attempt at it."""
        columns = [f"`{f.name}`" for f in self.schema.fields if f.name != "source_id"]
        rows.sparkSession.sql(
            f"INSERT OVERWRITE TABLE {self._full(table)} PARTITION (batch = {int(batch)}, source_id) "
            f"SELECT {', '.join(columns)}, source_id FROM {{rows}}",
            rows=rows,
        )
        return self.written(table, batch)

    def written(self, table: str, batch: int | None = None) -> list[Part]:
        """The parts that a load's table holds, or one batch of them, from the catalog's partitions."""
        found, only = [], "" if batch is None else f" PARTITION (batch = {int(batch)})"
        for row in self.spark.sql(f"SHOW PARTITIONS {self._full(table)}{only}").collect():
            batch, source = (value.split("=", 1)[1] for value in row[0].split("/"))
            if not source.lstrip("-").isdigit():
                raise ValueError(f"rows for {self.name} have no source_id")
            found.append(Part(table, int(source), int(batch), int(batch)))
        return sorted(found)

    def write(self, rows: DataFrame, load_id: str) -> list[Part]:
        """Store a load's rows without showing them yet; a failed write leaves nothing."""
        table = f"{self.base}__{short_name(load_id)}_{new_token()}"
        self.begin(table)
        try:
            parts = self.insert(rows, table)
            set_properties(self.spark, f"{self.namespace}.{table}", {FINISHED: "true"})
        except BaseException:
            self._drop(table)
            raise
        return parts

    def finished(self, load_id: str, sources: set[int]) -> list[Part] | None:
        """The parts of ``sources`` that an earlier attempt at this load wrote to its end, if any."""
        for table in self.tables(short_name(load_id)):
            if FINISHED in table_properties(self.spark, f"{self.namespace}.{table}"):
                parts = [p for p in self.written(table) if p.source in sources]
                if {p.source for p in parts} == sources:
                    return parts
        return None

    def tables(self, load: str = "") -> list[str]:
        """Names of all loads' tables, those of stopped loads included."""
        rows = self.spark.sql(f"SHOW TABLES IN `{self.namespace}` LIKE '{self.base}__{load}*'").collect()
        return sorted(r["tableName"] for r in rows if r["tableName"].startswith(f"{self.base}__{load}"))

    # Showing

    def publish(self, state: State) -> None:
        """Show the parts of ``state`` and record it, in one step."""
        text = state.text()
        pieces = [text[at : at + PROPERTY_CHARS] for at in range(0, len(text), PROPERTY_CHARS)]
        properties = ", ".join(f"'{STATE_PROPERTY}.{n:05d}' = '{piece}'" for n, piece in enumerate(pieces))
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {quote(self.name)} TBLPROPERTIES ({properties}) AS {self._query(state.parts, self.shown)}"
        )

    def _query(self, parts: Sequence[Part], names: Sequence[str]) -> str:
        columns = ", ".join(f"`{c}`" for c in names)
        if not parts:
            empty = ", ".join(f"CAST(NULL AS {self.schema[c].dataType.simpleString()}) AS `{c}`" for c in names)
            return f"SELECT {empty} WHERE false"
        places: dict[str, dict[tuple[int, int], list[int]]] = defaultdict(lambda: defaultdict(list))
        for p in parts:
            places[p.table][p.first, p.last].append(p.source)
        return " UNION ALL ".join(
            f"SELECT {columns} FROM {self._full(table)} WHERE "
            + " OR ".join(
                f"(batch BETWEEN {first} AND {last} AND source_id IN ({', '.join(map(str, sorted(sources)))}))"
                for (first, last), sources in sorted(batches.items())
            )
            for table, batches in sorted(places.items())
        )

    def put(self, parts: Sequence[Part], load_id: str, whole: bool = False) -> None:
        """Show ``parts`` in place of all that their sources held, or with ``whole`` of everything."""
        state = self.state()
        sources = {p.source for p in parts}
        old = [p for p in state.parts if whole or p.source in sources]
        state.parts = [p for p in state.parts if p not in old] + list(parts)
        state.loads.append(Load(short_name(load_id), list(parts), old))
        self.publish(state)

    def append(self, rows: DataFrame, stream: str, batch: int) -> None:
        """Add a stream's batch to what its sources hold; a batch that was shown before is left out."""
        table, state = self._stream_table(stream), self.state()
        if batch <= state.streams.get(table, -1):
            return
        self.begin(table)
        for part in self.insert(rows, table, batch):
            shown = [p for p in state.parts if (p.table, p.source) == (table, part.source)]
            if shown:
                latest = max(shown, key=lambda p: p.last)
                state.parts.remove(latest)
                part = replace(part, first=latest.first)
            state.parts.append(part)
        state.streams[table] = batch
        self.publish(state)

    def _stream_table(self, stream: str) -> str:
        return f"{self.base}__{STREAM}{short_name(stream)}"

    def ensure(self) -> None:
        """Make the view, empty, unless it is there."""
        if not self.exists():
            ensure_namespace(self.spark, self.namespace)
            self.publish(State())

    # Taking back, erasing, cleaning up

    def can_undo(self, load_id: str) -> bool:
        """Whether this load was made and all that it replaced is still there."""
        old = [x.old for x in self.state().loads if x.name == short_name(load_id)]
        return bool(old) and None not in old

    def undo(self, load_id: str) -> None:
        """Put back what ``load_id`` replaced, where its own rows still show."""
        if not self.can_undo(load_id):
            raise UnknownLoadError(f"{self.name} has no load {load_id} that can be undone")
        state = self.state()
        wanted = [x for x in state.loads if x.name == short_name(load_id)]
        state.loads = [replace(x, undone=True) if x in wanted else x for x in state.loads]
        for load in reversed(wanted):
            sources = {p.source for p in load.new if p in state.parts}
            back = [p for p in _restored(load, state.loads) if p.source in sources]
            state.parts = [p for p in state.parts if p not in load.new] + [p for p in back if p not in state.parts]
        self.publish(state)

    def erase(self, column: str, values: DataFrame) -> None:
        """Remove the rows whose ``column`` is among ``values``, from shown and earlier parts alike.

        Only sources that hold such rows are written anew; then their old files go.  Other
        loads must not run meanwhile.
        """
        self.clean_up(abandoned_after=0, keep_undo=True)
        values = values.select(column).distinct()
        for table in self.tables():
            stored = read_table(self.spark, f"{self.namespace}.{table}")
            hit = {r[0] for r in stored.join(values, column, "left_semi").select("source_id").distinct().collect()}
            if not hit:
                continue
            clean = f"{self.base}__{new_token()}"
            self.begin(clean)
            columns = ", ".join(f"`{c}`" for c in stored.columns)
            kept = stored.where(F.col("source_id").isin(*hit)).join(values, column, "left_anti")
            self.spark.sql(
                f"INSERT INTO {self._full(clean)} PARTITION (batch, source_id) SELECT {columns} FROM {{rows}}", rows=kept
            )
            self._move(table, clean, hit)
            self._drop_parts([p for p in self.written(table) if p.source in hit])

    def _move(self, table: str, clean: str, sources: set[int]) -> None:
        def moved(parts: Iterable[Part]) -> list[Part]:
            return [replace(p, table=clean) if p.table == table and p.source in sources else p for p in parts]

        state = self.state()
        state.parts = moved(state.parts)
        state.loads = [replace(x, new=moved(x.new), old=None if x.old is None else moved(x.old)) for x in state.loads]
        self.publish(state)

    def clean_up(self, abandoned_after: float = ABANDONED_AFTER_SECONDS, keep_undo: bool = False) -> None:
        """Delete the parts that the view does not show, and so all chance to undo loads.

        Unpublished rows of the last ``abandoned_after`` seconds may belong to a load that
        still runs and stay.  ``keep_undo`` keeps what earlier loads replaced as well.
        """
        state = self.state()
        needed = list(state.parts)
        for load in state.loads if keep_undo else []:
            needed += load.new + (load.old or [])
        if not keep_undo:
            state.loads = [replace(x, old=None) for x in state.loads]
            self.publish(state)
        known = {p.table for p in needed} | {p.table for x in state.loads for p in x.new} | {*state.streams}
        spans = defaultdict(list)
        for p in needed:
            spans[p.table, p.source].append((p.first, p.last))
        for table in self.tables():
            begun = int(table_properties(self.spark, f"{self.namespace}.{table}").get(BEGUN, 0))
            if table not in known and time.time() - begun < abandoned_after:
                continue
            written = self.written(table)
            running = state.streams.get(table, -1) if abandoned_after and table.startswith(f"{self.base}__{STREAM}") else None
            unused = [
                p for p in written
                if not any(first <= p.first <= last for first, last in spans[table, p.source])
                and (running is None or p.first <= running)
            ]
            if len(unused) == len(written) and table not in state.streams:
                self._drop(table)
            else:
                self._drop_parts(unused)

    def _drop(self, table: str) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {self._full(table)}")

    def _drop_parts(self, parts: Sequence[Part]) -> None:
        for p in parts:
            where = f"PARTITION (batch = {p.first}, source_id = {p.source})"
            self.spark.sql(f"ALTER TABLE {self._full(p.table)} DROP IF EXISTS {where}")

    def stored_rows(self) -> DataFrame:
        """Rows per source in all data files of this table's loads, whether the view shows them or not.

        Counted from the files themselves, so that leftovers unknown to the catalog show too.
        """
        place = self.spark.catalog.getDatabase(self.namespace).locationUri.rstrip("/")
        reader = self.spark.read.format(self.fmt).schema(self.schema).option("recursiveFileLookup", "true")
        files = reader.load(f"{place}/{self.base}__*")
        source = F.regexp_extract(F.col("_metadata.file_path"), "source_id=(-?[0-9]+)", 1).cast("int")
        return files.groupBy(source.alias("source_id")).agg(F.count("*").alias("stored_rows"))


def _restored(load: Load, loads: Sequence[Load]) -> list[Part]:
    """What stood before ``load``, less what loads undone since had put there."""
    back: list[Part] = []
    for part in load.old or []:
        maker = next((x for x in loads if x.undone and x is not load and part in x.new), None)
        back += [part] if maker is None else [p for p in _restored(maker, loads) if p.source == part.source]
    return back
