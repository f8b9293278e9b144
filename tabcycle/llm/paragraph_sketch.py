"""Fingerprints of texts from which the differing paragraphs can be read.

A text is the set of its paragraphs' digests. An invertible Bloom lookup table
keeps, in each cell, the number of digests put there, their XOR and the XOR of
their hashes; each digest goes into three cells (Goodrich and Mitzenmacher,
2011). Subtract the tables of two versions, and equal paragraphs cancel. A cell
with a single digest left gives it away. Taking that digest out of its other
cells lays further ones bare, until the table is empty.

The fingerprint is one small table, enough for a small edit. If peeling gets
stuck, the digests are dealt into sections of bounded size, and each section is
sketched and peeled by itself, in a larger table where that fails too. So the
work follows the length of the texts. A section whose table would be larger
than its plain digests is compared digest by digest.

Everything is column expressions; no row needs another one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabcycle.llm.common import fresh_names

#: Ends of paragraphs: line breaks, and white space after the end of a sentence.
PARAGRAPH_END = r"[\n\r]+|(?<=[.!?][^\p{L}\p{N}\s]{0,4})\s+"
#: Cells in each third of a fingerprint and of the larger retry.
_SLOTS, _RETRY_SLOTS = 8, 16
#: Digests of both versions together in a section, on average.
_SECTION = 12
#: Rounds in which a table of that size is peeled or stuck.
_ROUNDS = 9


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """Compute ``value`` once for all the places that ``use`` puts it in."""
    return F.element_at(F.transform(F.array(value), use), 1)


def digests(text: Column) -> Column:
    """Distinct 64-bit digests of the paragraphs; none for a null or blank text."""
    parts = F.filter(F.split(F.coalesce(text, F.lit("")), PARAGRAPH_END), lambda p: F.trim(p) != "")
    return F.array_distinct(F.transform(parts, lambda p: F.xxhash64(p)))


def _placed(cells: Column, slots: int) -> Column:
    """Cells that hold one digest each, with the three places of that digest."""
    return F.transform(cells, lambda c: F.struct(
        c["n"].alias("n"), c["key"].alias("key"), c["mark"].alias("mark"),
        *[(F.shiftrightunsigned(c["mark"], 8 * j).bitwiseAND(F.lit(slots - 1)) + j * slots).cast("int").alias(f"c{j}") for j in range(3)],
    ))


def _add(cell: Column, row: Column, sign: int) -> Column:
    return F.struct(
        (cell["n"] + row["n"] * sign).alias("n"),
        cell["key"].bitwiseXOR(row["key"]).alias("key"),
        cell["mark"].bitwiseXOR(row["mark"]).alias("mark"),
    )


def _put(cells: Column, rows: Column, sign: int) -> Column:
    """Add rows to, or take them out of, all cells they belong to."""

    def one(cell: Column, i: Column) -> Column:
        own = F.filter(rows, lambda r: (r["c0"] == i) | (r["c1"] == i) | (r["c2"] == i))
        return F.aggregate(own, cell, lambda c, r: _add(c, r, sign))

    return F.transform(cells, one)


def sketch(keys: Column, slots: int = _SLOTS) -> Column:
    """Invertible lookup table of ``3 * slots`` cells over an array of digests."""
    empty = F.struct(F.lit(0).alias("n"), F.lit(0).cast("long").alias("key"), F.lit(0).cast("long").alias("mark"))
    single = F.transform(keys, lambda k: F.struct(F.lit(1).alias("n"), k.alias("key"), F.xxhash64(k, F.lit(slots)).alias("mark")))
    return _let(_placed(single, slots), lambda rows: _put(F.array_repeat(empty, 3 * slots), rows, 1))


def peel(ours: Column, theirs: Column, slots: int = _SLOTS) -> Column:
    """Digests that only one of two tables holds, or null if they can't all be read."""
    less = F.zip_with(ours, theirs, lambda a, b: _add(a, F.struct(b["n"].alias("n"), b["key"].alias("key"), b["mark"].alias("mark")), -1))
    start = F.struct(less.alias("cells"), F.array().cast("array<bigint>").alias("found"))

    def step(state: Column) -> Column:
        single = F.filter(state["cells"], lambda c: (F.abs(c["n"]) == 1) & (F.xxhash64(c["key"], F.lit(slots)) == c["mark"]))

        def take(rows: Column) -> Column:
            found = F.concat(state["found"], F.transform(rows, lambda r: r["key"]))
            return F.struct(_put(state["cells"], rows, -1).alias("cells"), found.alias("found"))

        return _let(_placed(F.array_distinct(single), slots), lambda rows: F.when(F.size(rows) == 0, state).otherwise(take(rows)))

    done = F.aggregate(F.sequence(F.lit(1), F.lit(_ROUNDS)), start, lambda state, _: step(state))
    return _let(done, lambda s: F.when(~F.exists(s["cells"], lambda c: (c["n"] != 0) | (c["key"] != 0)), s["found"]))


def difference(ours: Column, theirs: Column, our_sketch: Column, their_sketch: Column) -> Column:
    """Digests of the paragraphs that only one of two texts has.

    ``ours`` and ``theirs`` are the digests, from which larger tables are made
    where the two given sketches can't be read.
    """
    sections = F.greatest(F.lit(1), F.ceil((F.size(ours) + F.size(theirs)) / _SECTION))

    def in_section(keys: Column, s: Column) -> Column:
        return F.filter(keys, lambda k: F.pmod(k, sections) == s)

    def section(s: Column) -> Column:
        return _let(F.struct(in_section(ours, s).alias("a"), in_section(theirs, s).alias("b")), lambda own: F.coalesce(
            peel(sketch(own["a"]), sketch(own["b"])),
            peel(sketch(own["a"], _RETRY_SLOTS), sketch(own["b"], _RETRY_SLOTS), _RETRY_SLOTS),
            F.concat(F.array_except(own["a"], own["b"]), F.array_except(own["b"], own["a"])),
        ))

    return F.coalesce(
        peel(our_sketch, their_sketch),
        F.flatten(F.transform(F.sequence(F.lit(0).cast("long"), sections - 1), section)),
    )


def likeness(ours: Column, theirs: Column, differing: Column) -> Column:
    """Paragraphs in common as a share of all; 1 for two texts without any."""
    both = (F.size(ours) + F.size(theirs) + F.size(differing)) / 2
    return F.when(both == 0, 1.0).otherwise(1.0 - F.size(differing) / both)


def as_text(table: Column) -> Column:
    """A table as one line of hex digits, cell by cell."""
    return F.array_join(F.transform(table, lambda c: F.concat_ws(".", F.hex(c["n"]), F.hex(c["key"]), F.hex(c["mark"]))), "-")


def compare_versions(df: DataFrame, text: str, others: dict[str, str]) -> DataFrame:
    """Sketch the text in column ``text`` and those in ``others``, and compare them.

    ``others`` maps the column of another version to a short name. Adds
    ``fingerprint``, and for each name ``<name>_fingerprint`` and
    ``near_<name>``, the share of paragraphs in common (0 to 1). Columns of
    those names are replaced. Equal texts have equal fingerprints. Null, empty
    and blank texts have no paragraphs and are all alike.
    """
    df = fresh_names(df, ["fingerprint", *[f"{n}_fingerprint" for n in others.values()], *[f"near_{n}" for n in others.values()]])
    columns = {"": text} | {name: column for column, name in others.items()}
    out = df.withColumns({f"_keys_{n}": digests(F.col(c)) for n, c in columns.items()})
    out = out.withColumns({f"_cells_{n}": sketch(F.col(f"_keys_{n}")) for n in columns})

    def near(name: str) -> Column:
        ours, theirs = F.col("_keys_"), F.col(f"_keys_{name}")
        return _let(difference(ours, theirs, F.col("_cells_"), F.col(f"_cells_{name}")), lambda d: likeness(ours, theirs, d))

    return out.select(
        *[f"`{c}`" for c in df.columns],
        as_text(F.col("_cells_")).alias("fingerprint"),
        *[as_text(F.col(f"_cells_{n}")).alias(f"{n}_fingerprint") for n in others.values()],
        *[near(n).alias(f"near_{n}") for n in others.values()],
    )
