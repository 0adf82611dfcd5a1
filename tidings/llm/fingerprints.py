"""Document fingerprints: invertible Bloom lookup sketches of the pieces of a text.

A text is cut into pieces after each sentence, line and long word, so that an edit changes only the pieces around it. Each
piece's digest is added to one cell in each of the two halves of a table; a cell holds a count and its digests combined by
exclusive or. Only cells in use are kept, and the table's width is a power of two that follows from the number of pieces.

Two texts are compared by their sketches: the wider one is folded to the other's width and subtracted, which leaves the pieces
that only one text has. Cells with a single digest give it away; it is taken out of its other cell, until none is left. If
digests remain, both texts are entered in wider tables and compared again.

Everything runs as DataFrame expressions on the row of a text: no cell is ever shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.operators.ranking import with_global_position
from tidings.sources.tables import read_table

ROOM = 4  # each half has 2**ROOM to 2**(ROOM + 1) cells for each piece
WIDER = 4  # a comparison that fails is tried again with 2**WIDER times the cells, up to 2**MOST in a half
MOST = 60
TURNS = 12

# A blank after a word of 11 characters, a sentence or a line, or a mark that ends a clause where words have no blanks between them.
PIECE_END = "(?:\\s(?:(?<=\\S{11}\\s)|(?<=[.!?]\\s)|(?<=\n))|[。！？，；])\\s*"
_CHECK = (1 << 24) - 1


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, where the value is computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _held(**columns: Column) -> Column:
    """Columns computed once for all later uses."""
    return F.inline(F.array(F.struct(*[c.alias(name) for name, c in columns.items()])))


def _checked(key: Column) -> Column:
    """A digest of 64 bits: 40 of the piece's hash, and 24 that confirm them."""
    return key.bitwiseOR(F.xxhash64(key).bitwiseAND(F.lit(_CHECK)))


def piece_digests(text: Column) -> Column:
    """Distinct digests of the text's pieces, by one rule for texts of any length."""
    pieces = F.filter(F.split(text, PIECE_END), lambda p: p != "")
    return F.transform(F.array_distinct(F.transform(pieces, lambda p: F.xxhash64(p).bitwiseAND(F.lit(~_CHECK)))), _checked)


def _entries(digests: Column, count: Column, bits: Column) -> Column:
    """What each digest adds to a table with 2**bits cells in each half.

    The second half has the numbers -1, -2 and so on, so that halving all numbers folds a table to half its width.
    """
    place = lambda d, seed: F.call_function("shiftrightunsigned", F.xxhash64(d, F.lit(seed)), (64 - bits).cast("int"))
    entry = lambda d, cell: F.struct(cell.alias("cell"), count.alias("count"), d.alias("digest"))
    return F.flatten(F.transform(digests, lambda d: F.array(entry(d, place(d, 0)), entry(d, F.bitwise_not(place(d, 1))))))


def _added(entries: Column) -> Column:
    """Add up the entries of each cell, and drop cells that come out empty."""

    def summed(rows: Column) -> Column:
        first = lambda r, i: (i == 0) | (F.get(rows, i - 1)["cell"] != r["cell"])
        starts = F.filter(F.transform(rows, lambda r, i: F.when(first(r, i), i)), lambda i: i.isNotNull())
        return _once(starts, lambda s: F.transform(s, lambda i, n: cell(rows, i, F.coalesce(F.get(s, n + 1), F.size(rows)) - i)))

    def cell(rows: Column, start: Column, size: Column) -> Column:
        plus = lambda a, b: F.struct(a["cell"].alias("cell"), (a["count"] + b["count"]).alias("count"), a["digest"].bitwiseXOR(b["digest"]).alias("digest"))
        return F.when(size == 1, F.get(rows, start)).otherwise(F.aggregate(F.slice(rows, start + 2, size - 1), F.get(rows, start), plus))

    return F.filter(_once(F.sort_array(entries), summed), lambda c: (c["count"] != 0) | (c["digest"] != 0))


def sketch(digests: Column) -> Column:
    """The sketch of a text: ``bits``, the binary logarithm of its width, ``pieces``, their number, and the ``cells`` in use."""
    bits = F.ceil(F.log2(F.greatest(F.size(digests), F.lit(1)))).cast("int") + ROOM
    return F.struct(bits.alias("bits"), F.size(digests).alias("pieces"), _added(_entries(digests, F.lit(1), bits)).alias("cells"))


def _folded(of: Column, bits: Column, sign: int) -> Column:
    """The sketch's cells in a table of 2**bits cells, counted with ``sign``."""
    narrow = lambda c: F.call_function("shiftright", c["cell"], of["bits"] - bits)
    return F.transform(of["cells"], lambda c: F.struct(narrow(c).alias("cell"), (sign * c["count"]).alias("count"), c["digest"].alias("digest")))


def _peeled(cells: Column, bits: Column) -> Column:
    """Take digests out of a difference until none is alone in its cell: the cells left, and how many were found by sign.

    All digests of one half combine to 0 with those found once none is left, so the cells need not be worked out again to
    see that they are empty.
    """
    state = lambda cells, plus, minus, going: F.struct(cells.alias("cells"), plus.alias("plus"), minus.alias("minus"), going.alias("going"))
    single = lambda c: (F.abs(c["count"]) == 1) & (_checked(c["digest"].bitwiseAND(F.lit(~_CHECK))) == c["digest"])
    of_sign = lambda cells, sign: F.array_distinct(F.transform(F.filter(cells, lambda c: c["count"] == sign), lambda c: c["digest"]))

    def turn(s: Column, alone: Column, plus: Column, minus: Column) -> Column:
        whole = F.aggregate(s["cells"], F.lit(0).cast("long"), lambda x, c: F.when(c["cell"] >= 0, x.bitwiseXOR(c["digest"])).otherwise(x))
        rest = F.aggregate(F.concat(plus, minus), whole, lambda x, d: x.bitwiseXOR(d))
        removed = _added(F.concat(s["cells"], _entries(plus, F.lit(-1), bits), _entries(minus, F.lit(1), bits)))
        return state(F.when(rest == 0, F.slice(s["cells"], 1, 0)).otherwise(removed), s["plus"] + F.size(plus), s["minus"] + F.size(minus), F.size(alone) > 0)

    def step(s: Column, _: Column) -> Column:
        found = lambda alone: _once(F.struct(of_sign(alone, 1).alias("plus"), of_sign(alone, -1).alias("minus")), lambda f: turn(s, alone, f["plus"], f["minus"]))
        return F.when(s["going"] & (F.size(s["cells"]) > 0), _once(F.filter(s["cells"], single), found)).otherwise(s)

    return F.aggregate(F.sequence(F.lit(1), F.lit(TURNS)), state(cells, F.lit(0), F.lit(0), F.lit(True)), step)


def likeness(a: Column, b: Column, a_digests: Column, b_digests: Column) -> Column:
    """The share of common pieces in all pieces of two texts, from their sketches; 1 if neither has any.

    The digests are there to fill wider tables when the difference of the sketches can't be resolved.
    """
    outcome = lambda left, plus, minus: F.struct(left.alias("left"), plus.alias("plus"), minus.alias("minus"))

    def tried(attempt: Column) -> Column:
        bits = F.when(attempt == 0, F.least(a["bits"], b["bits"])).otherwise(F.least(F.greatest(a["bits"], b["bits"]) + WIDER * attempt, F.lit(MOST)))
        anew = lambda bits: F.concat(_entries(a_digests, F.lit(1), bits), _entries(b_digests, F.lit(-1), bits))
        stored = lambda bits: F.concat(_folded(a, bits, 1), _folded(b, bits, -1))
        entries = lambda bits: F.when(attempt == 0, stored(bits)).otherwise(anew(bits))
        return _once(bits, lambda w: _once(_peeled(_added(entries(w)), w), lambda s: outcome(F.size(s["cells"]), s["plus"], s["minus"])))

    attempts = F.sequence(F.lit(0), F.lit(MOST // WIDER))
    found = F.aggregate(attempts, outcome(F.lit(1), F.lit(0), F.lit(0)), lambda s, n: F.when(s["left"] == 0, s).otherwise(tried(n)))
    return _once(found, lambda f: F.when(a["pieces"] + f["minus"] == 0, 1.0).otherwise((a["pieces"] - f["plus"]) / (a["pieces"] + f["minus"])))


def as_text(of: Column) -> Column:
    """A sketch as a string: its bits, then number, count and digest (in hex) of each cell."""
    cell = lambda c: F.concat_ws(":", c["cell"], c["count"], F.hex(c["digest"]))
    return F.concat_ws(";", of["bits"], F.array_join(F.transform(of["cells"], cell), ","))


def edit_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprint every text and an edited version of it, and say how alike it is to this and to the next document.

    The edited text replaces the last quarter of the characters by the first as many of the next document by doc_id;
    the first document follows the last. Fingerprints are sketches written by ``as_text``, so equal texts have equal ones, and
    likeness can be had from them alone. Null texts count as empty. Rows without a doc_id are left out, and rows that repeat a
    doc_id and text count once.
    """
    texts = docs.filter("doc_id is not null").select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("mark", F.xxhash64("text"))
    ids = texts.select("doc_id", "mark", F.length("text").alias("n_chars")).distinct()
    placed = with_global_position(ids, [F.col("doc_id"), F.col("mark")])
    following = placed.select(F.col("doc_id").alias("next_id"), F.col("mark").alias("next_mark"), F.col("pos").alias("next_pos"))
    order = placed.join(following, F.col("pos") % max(1, placed.count()) + 1 == F.col("next_pos")).drop("pos", "next_pos")
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = texts.repartition(parts, "doc_id", "mark").dropDuplicates(["doc_id", "mark"])

    part = lambda text, size: F.expr(f"left({text}, cast({size} as int))")
    to_next = order.select(F.col("next_id").alias("doc_id"), F.col("next_mark").alias("mark"), F.struct("doc_id", "mark", "n_chars").alias("of"))
    after = texts.join(to_next, ["doc_id", "mark"]).select("of.*", part("text", "of.n_chars div 4").alias("head"), piece_digests(F.col("text")).alias("c"))
    both = texts.join(after.repartition(parts, "doc_id", "mark"), ["doc_id", "mark"])
    both = both.select("doc_id", "n_chars", "text", "c", _held(edited=F.concat(part("text", "n_chars - n_chars div 4"), F.col("head"))))
    digests = both.select("doc_id", "n_chars", "c", _held(edited_sha256=F.sha2("edited", 256), a=piece_digests(F.col("text")), b=piece_digests(F.col("edited"))))
    a, b, c = F.col("a"), F.col("b"), F.col("c")
    sketches = digests.select("*", _held(own=sketch(a), edited=sketch(b), after=sketch(c)))
    return sketches.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        as_text(F.col("own")).alias("fingerprint"),
        as_text(F.col("edited")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("edited"), a, b).alias("near_edited"),
        likeness(F.col("own"), F.col("after"), a, c).alias("near_next"),
    )


def fingerprint_report(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprints of all stored documents."""
    return edit_fingerprints(read_table(spark, folder, "documents"))
