"""The desk's jobs as Structured Streaming queries with exactly-once effects.

Each request log is read as a file stream with its declared schema; its files arrive in seq
order. ``foreachBatch`` handles a micro-batch with the plans of the batch jobs
(:mod:`shelfwork.plans.workflows`), on the stored tables together with what earlier micro-batches
added to them. Who was first to ask for a copy, to return a loan or to use an e-mail is so told by
joins and aggregations, whose cost for each request is far below that of keyed state.

What a micro-batch added is written to a folder of its own, once. When a query restarts, Spark
replays any batch whose end it had not recorded, with the same id and rows; outputs which that
batch already committed are reused and nothing is applied twice. The last number given out is
handed from batch to batch.

Tables are looked up once per micro-batch, so let a micro-batch hold many requests where they
are large.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfwork.operators.relational import materialize, max_key
from shelfwork.plans import reports as R
from shelfwork.plans import traffic as T
from shelfwork.plans import workflows as W
from shelfwork.plans.interleaved import interleaved_desk_log
from shelfwork.schema import AUTHORS, BORROWINGS, GENRES, SPECS, columns
from shelfwork.sources.store import OutputStore
from shelfwork.sources.tables import read_library


def request_stream(spark: SparkSession, source: str, schema: StructType, files_per_batch: int = 1) -> DataFrame:
    """A stream of requests from Parquet files arriving under ``source`` in seq order."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source)


def run_until_drained(stream: DataFrame, checkpoint: str, handle: Callable[[DataFrame, int], None]) -> None:
    """Process everything available now, then stop (resumable from ``checkpoint``)."""
    query = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


class _DeskJob:
    """Shared bookkeeping: what each micro-batch added, in a folder of its own.

    ``outcomes`` is written last and marks the batch as done; ``totals`` holds the highest
    settled seq and the last numbers given out. A request at or below the highest settled
    seq is a repeated delivery and changes nothing; one that was never handled before raises
    an error, since its turn has passed.
    """

    numbered: tuple[str, ...] = ()  # tables that get new rows

    def __init__(self, spark: SparkSession, tables: str, out: str):
        self.spark = spark
        self.lib = read_library(spark, tables)
        self.store = OutputStore(spark, f"{out}/state")
        self.checkpoint = f"{out}/checkpoint"
        self._found: dict[str, str] = {}

    def process(self, rows: DataFrame, batch_id: int, totals: dict[str, int]) -> dict[str, DataFrame]:
        """Outputs of a micro-batch, ``new_<table>`` of numbered tables included. ``rows`` may hold copies."""
        raise NotImplementedError

    def _path(self, name: str) -> str:
        if name not in self._found:
            self._found[name] = self.store.committed_path(name)
        return self._found[name]

    def _batches(self) -> int:
        """How many batches are done."""
        begun = self.store.numbered("batches")
        return begun[-1] + self.store.has(f"{_folder(begun[-1])}/outcomes") if begun else 0

    def added(self, name: str, schema: StructType, before: int | None = None) -> DataFrame:
        """Output ``name`` of all batches that are done, or of those below ``before``."""
        paths = [self._path(f"{_folder(b)}/{name}") for b in range(self._batches() if before is None else before)]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema).limit(0)

    def table(self, name: str, before: int | None = None) -> DataFrame:
        """A stored table with all rows that the stream added, or those of batches below ``before``."""
        return self.lib.table(name).unionByName(self.added(f"new_{name}", SPECS[name].schema, before))

    def _totals(self, batch_id: int) -> dict[str, int]:
        if batch_id == 0:
            return {name: max_key(self.lib.table(name), SPECS[name].key) for name in self.numbered}
        stored = self.spark.read.schema(TOTALS_SCHEMA).parquet(self._path(f"{_folder(batch_id - 1)}/totals"))
        return {r.name: r.value for r in stored.collect()}

    def _new(self, rows: DataFrame, batch_id: int, settled: int | None) -> DataFrame:
        """The rows that earlier batches haven't handled."""
        if settled is None:
            return rows
        repeated = rows.where(F.col("seq") <= settled).select("seq")
        low, high = repeated.agg(F.min("seq"), F.max("seq")).first()
        if low is not None:
            handled = self.added("outcomes", SEQ_SCHEMA, batch_id).where(F.col("seq").between(low, high))
            missed = repeated.join(handled, "seq", "left_anti").first()
            if missed:
                raise ValueError(f"request {missed.seq} arrived after request {settled} was settled; files must arrive in seq order")
        return rows.where(F.col("seq") > settled)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        folder = _folder(batch_id)
        if self.store.has(f"{folder}/outcomes"):
            return
        totals = self._totals(batch_id)
        rows = self._new(self.store.write(f"{folder}/requests", batch), batch_id, totals.get("seq"))
        outputs = self.process(rows, batch_id, totals)
        outcomes = outputs.pop("outcomes")
        for name, df in outputs.items():
            self.store.write(f"{folder}/{name}", df)
        for name in self.numbered:
            totals[name] = max(totals[name], max_key(self.store.read(f"{folder}/new_{name}"), SPECS[name].key))
        totals["seq"] = max_key(rows, "seq") or totals.get("seq")
        self.store.write(f"{folder}/totals", self.spark.createDataFrame([(k, v) for k, v in totals.items() if v is not None], TOTALS_SCHEMA))
        self.store.write(f"{folder}/outcomes", outcomes)

    def run(self, source: str, schema: StructType, files_per_batch: int) -> None:
        run_until_drained(request_stream(self.spark, source, schema, files_per_batch), self.checkpoint, self.handle)


def _folder(batch_id: int) -> str:
    return f"batches/{batch_id:012d}"


SEQ_SCHEMA = columns("seq BIGINT")
TOTALS_SCHEMA = columns("name STRING, value BIGINT")
CLOSURE_SCHEMA = columns("borrowing_id BIGINT, seq BIGINT, return_date DATE")
OUTCOME_SCHEMAS = {
    "checkout": columns("seq BIGINT, status STRING, borrowing_id BIGINT"),
    "return": columns("seq BIGINT, status STRING"),
    "reader": columns("seq BIGINT, status STRING, reader_id BIGINT"),
    "book": columns("seq BIGINT, status STRING, book_id BIGINT"),
}


class CheckoutStream(_DeskJob):
    """Checkout requests as they arrive; a copy that the stream has lent stays out."""

    numbered = ("borrowings",)

    def process(self, rows, batch_id, totals):
        lib = self.lib.with_tables(borrowings=self.table("borrowings", batch_id))
        res = W.checkout_books(lib, rows, start_after=totals["borrowings"])
        return {"new_borrowings": res.new_loans, "outcomes": res.outcomes}


class ReturnStream(_DeskJob):
    """Return requests as they arrive; a loan that the stream has closed is closed for good."""

    def process(self, rows, batch_id, totals):
        closed = self.added("closures", CLOSURE_SCHEMA, batch_id)
        res = W.return_books(self.lib, rows, closed=closed)
        return {"closures": res.closures, "outcomes": res.outcomes}

    def loans(self) -> DataFrame:
        """The loan table with every closure of the stream."""
        return W.close_loans(self.lib.borrowings, self.added("closures", CLOSURE_SCHEMA))


class SignupStream(_DeskJob):
    """Sign-ups as they arrive; an e-mail that the stream has registered is taken."""

    numbered = ("readers",)

    def process(self, rows, batch_id, totals):
        res = W.add_readers(self.lib.with_tables(readers=self.table("readers", batch_id)), rows, start_after=totals["readers"])
        return {"new_readers": res.new_readers, "outcomes": res.outcomes}


class BookIntakeStream(_DeskJob):
    """New copies as they arrive; an author or genre is created on first use only."""

    numbered = ("authors", "genres", "books")

    def process(self, rows, batch_id, totals):
        made = {s.name: self.table(s.name, batch_id) for s in (AUTHORS, GENRES)}
        res = W.add_books(self.lib.with_tables(**made), rows, start_after=totals)
        return {"new_authors": res.new_authors, "new_genres": res.new_genres, "new_books": res.new_books, "outcomes": res.outcomes}


class OpenLoansLive(_DeskJob):
    """Checkouts and returns as one stream; the open loans kept as a table.

    Every micro-batch writes the open loans it leaves, at most one or two for each copy, and
    the next one starts from them. Titles and names are joined when the listing is read.
    """

    numbered = ("borrowings",)

    def _open(self, batches: int) -> DataFrame:
        if batches == 0:
            return W.open_loans_of(self.lib.borrowings)
        return self.spark.read.schema(BORROWINGS.schema).parquet(self._path(f"{_folder(batches - 1)}/open_loans"))

    def process(self, rows, batch_id, totals):
        known = self._open(batch_id) if batch_id else materialize(self._open(0))
        co = rows.where(F.col("kind") == "checkout").select("seq", "requested_at", "book_id", "reader_id")
        rt = rows.where(F.col("kind") == "return").select("seq", "requested_at", "borrowing_id")
        res = interleaved_desk_log(self.lib.with_tables(borrowings=known), co, rt, start_after=totals["borrowings"])
        return {"new_borrowings": res.opened, "open_loans": W.open_loans_of(res.borrowings), "outcomes": res.outcomes}

    def listing(self) -> DataFrame:
        return R.open_loans(self.lib.with_tables(borrowings=self._open(self._batches())))


class TrafficWindows(_DeskJob):
    """Hourly desk traffic from the merged stream, late requests apart."""

    def process(self, rows, batch_id, totals):
        rows = rows.select("kind", "seq", "requested_at").dropDuplicates(["seq"])
        top = totals.get("latest")
        flagged = T.late_flags(rows, prior_max=None if top is None else F.timestamp_micros(F.lit(top)))
        latest = rows.agg(F.max(F.unix_micros("requested_at"))).first()[0]
        totals["latest"] = max((t for t in (top, latest) if t is not None), default=None)
        return {"counts": T.hourly_counts(flagged), "outcomes": rows.select("seq")}

    def windows(self) -> DataFrame:
        counts = self.added("counts", columns("kind STRING, window_start TIMESTAMP, requests BIGINT, late BIGINT"))
        return counts.groupBy("kind", "window_start").agg(
            F.sum("requests").cast("bigint").alias("requests"), F.sum("late").cast("bigint").alias("late")
        )


def checkout_stream(spark: SparkSession, tables: str, source: str, out: str, files_per_batch: int = 1) -> DataFrame:
    """Run the checkout stream over ``source`` until drained; return all outcomes.

    Where each delivery comes as several files, written in parallel and so in no order, ``files_per_batch``
    must be their number.
    """
    job = CheckoutStream(spark, tables, out)
    job.run(source, SPECS["checkout_requests"].schema, files_per_batch)
    return job.added("outcomes", OUTCOME_SCHEMAS["checkout"])


def return_stream(spark: SparkSession, tables: str, source: str, out: str, files_per_batch: int = 1) -> DataFrame:
    job = ReturnStream(spark, tables, out)
    job.run(source, SPECS["return_requests"].schema, files_per_batch)
    return job.added("outcomes", OUTCOME_SCHEMAS["return"])


def signup_stream(spark: SparkSession, tables: str, source: str, out: str, files_per_batch: int = 1) -> DataFrame:
    job = SignupStream(spark, tables, out)
    job.run(source, SPECS["reader_requests"].schema, files_per_batch)
    return job.added("outcomes", OUTCOME_SCHEMAS["reader"])


def book_intake_stream(spark: SparkSession, tables: str, source: str, out: str, files_per_batch: int = 1) -> DataFrame:
    job = BookIntakeStream(spark, tables, out)
    job.run(source, SPECS["book_requests"].schema, files_per_batch)
    return job.added("outcomes", OUTCOME_SCHEMAS["book"])


#: Schema of a merged checkout-and-return stream.
LOAN_DESK_SCHEMA = columns(
    "kind STRING, seq BIGINT, requested_at TIMESTAMP, book_id BIGINT, reader_id BIGINT, borrowing_id BIGINT"
)

#: Schema of the merged stream of all four logs, as far as traffic needs it.
TRAFFIC_SCHEMA = columns("kind STRING, seq BIGINT, requested_at TIMESTAMP")


def open_loans_live(spark: SparkSession, tables: str, source: str, out: str, files_per_batch: int = 1) -> DataFrame:
    job = OpenLoansLive(spark, tables, out)
    job.run(source, LOAN_DESK_SCHEMA, files_per_batch)
    return job.listing()


def desk_traffic_windows(spark: SparkSession, tables: str, source: str, out: str, files_per_batch: int = 1) -> DataFrame:
    job = TrafficWindows(spark, tables, out)
    job.run(source, TRAFFIC_SCHEMA, files_per_batch)
    return job.windows()
