"""Conversations as training texts of a limited number of tokens.

A turn becomes ``<turn role>text</turn>`` and a line break. Inside texts a backslash is
doubled and one is put behind the ``<`` of what looks like a mark of a turn, so no text can open
or close a turn, and :func:`read_turns` gives every text back as it was.

Long conversations are cut into windows. Prefix sums of the turns' tokens choose
where: each window takes as many whole turns as fit. Every later window repeats the
system turn and a limited number of the turns before it as context. Only the assistant's
new texts count for the loss, so each does so exactly once.

Turns are gathered in parts of ``PART_TURNS`` turn numbers, never a whole
conversation at once; what later parts repeat is handed to them beforehand. Only
built-in column functions run.

Defined cases: a null text counts as empty and a null role as a role without a name; turns with the same number are ordered by
role and text, and those without a number come first; repeated rows are repeated turns. A turn that is longer than the
limit gets a window of its own, uncut. A conversation without a system turn repeats only earlier turns. Other
columns are left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PART_TURNS = 256
BUDGET = 2048
HISTORY_TOKENS = 512
HISTORY_TURNS = 4
FEW_IDS = 1_000_000  # that many ids may be sent to all tasks

CLOSE = "</turn>\n"
SYSTEM, TARGET = "system", "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"(\\|<(?=/?turn))", r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(\\|<)\\", "$1")


def estimated_tokens(turn: Column) -> Column:
    """A token for every four bytes, which is about what subword vocabularies need for prose."""
    return F.ceil(F.octet_length(turn) / 4)


def part_of(turn: Column) -> Column:
    return F.floor(F.greatest(turn, F.lit(0)) / PART_TURNS)


def _context(rows: DataFrame) -> DataFrame:
    """What a later part repeats from before it: the first system turn of the first part, and the last turns of the part before."""
    later = rows.filter(F.col("turn") >= PART_TURNS)
    tail = rows.filter(F.pmod("turn", F.lit(PART_TURNS)) >= PART_TURNS - HISTORY_TURNS).withColumn("part", F.col("part") + 1)
    system = rows.filter((F.col("kind") == 0) & (F.col("part") == 0)).groupBy("conv").agg(F.min(F.struct(*(c for c in rows.columns if c != "conv"))).alias("s"))
    parts = later.select("conv", F.col("part").alias("to")).distinct()
    carried = system.join(parts, "conv").select("conv", "s.*", "to").withColumn("part", F.col("to")).drop("to")
    tail = tail.join(parts.withColumnRenamed("to", "part"), ["conv", "part"], "left_semi").filter("kind != 0 or part > 1")
    return carried.unionByName(tail).withColumn("own", F.lit(False))


def format_conversations(
    turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text",
    budget: int = BUDGET, count_tokens=estimated_tokens, with_context: bool = True,
) -> DataFrame:
    """One row per window: the conversation's id, part, window, text, loss, n_repeated.

    ``loss`` lists the [start, end) code points of ``text`` that are trained on; the first ``n_repeated``
    turns of a window stand in earlier ones too. ``count_tokens`` makes the number of tokens of a formatted
    turn from its text column. Without long conversations ``with_context=False`` saves looking for them.
    """
    role = F.coalesce(F.col(role_col), F.lit(""))
    body = escape(F.coalesce(F.col(text_col), F.lit("")))
    head = F.concat(F.lit("<turn "), F.url_encode(role), F.lit(">"))
    rows = turns.select(
        F.col(conv_col).alias("conv"), F.col(turn_col).alias("turn"), F.when(role == SYSTEM, 0).when(role == TARGET, 1).otherwise(2).alias("kind"),
        F.char_length(head).alias("head"), F.concat(head, body, F.lit(CLOSE)).alias("said"),
    ).withColumn("part", part_of(F.col("turn")))
    given = rows.withColumn("own", F.lit(True))
    if with_context:
        given = given.unionByName(_context(rows))
    given = given.withColumns({"tokens": count_tokens(F.col("said")).cast("bigint"), "chars": F.char_length("said")})
    members = F.sort_array(F.collect_list(F.struct("own", "turn", "said", "kind", "head", "tokens", "chars")))
    parts = given.groupBy("conv", "part").agg(members.alias("t"))

    sums = F.aggregate("t", F.array(F.lit(0).cast("bigint")), lambda a, x: F.concat(a, F.array(F.element_at(a, -1) + x["tokens"])))
    first = F.size(F.filter("t", lambda x: ~x["own"]))
    kept = (F.get("t", F.lit(0))["kind"] == 0).cast("int")  # whether a system turn stands first
    parts = parts.withColumns({"sums": sums, "first": first, "kept": kept})

    def choose(starts: Column, i: Column) -> Column:
        """Begin a window at turn ``i`` if the one before is full with it."""
        start = F.element_at(starts, -1)
        context = F.when(start > 0, F.col("kept") * F.get("sums", F.lit(1)) + HISTORY_TOKENS).otherwise(0)
        full = F.get("sums", i + 1) - F.get("sums", start) + context > budget
        return F.when(full & (i > start), F.concat(starts, F.array(i))).otherwise(starts)

    def window(start: Column, number: Column) -> Column:
        """The turns from ``start`` to the next window, behind the system turn and the last turns before."""
        earliest = F.greatest("kept", start - HISTORY_TURNS)
        near = F.when(earliest < start, F.sequence(earliest, start - 1)).otherwise(F.array().cast("array<int>"))
        history = F.size(F.filter(near, lambda i: F.get("sums", start) - F.get("sums", i) <= HISTORY_TOKENS))
        system = F.when(start > 0, F.col("kept")).otherwise(0)
        length = F.coalesce(F.get("starts", number + 1), F.size("t")) - start + history
        told = F.concat(F.slice("t", F.lit(1), system), F.slice("t", start - history + 1, length))
        return F.struct(number.alias("window"), told.alias("told"), (system + history).alias("n_repeated"))

    starts = F.aggregate(F.sequence("first", F.size("t") - 1), F.array("first"), choose)
    cut = parts.withColumn("starts", starts).select("conv", "part", F.inline(F.transform("starts", window)))

    nothing = F.struct(F.lit(0).alias("at"), F.lit(0).alias("i"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def mark(state: Column, x: Column) -> Column:
        span = F.struct((state["at"] + x["head"]).alias("start"), (state["at"] + x["chars"] - len(CLOSE)).alias("end"))
        new = (state["i"] >= F.col("n_repeated")) & (x["kind"] == 1)
        return F.struct((state["at"] + x["chars"]).alias("at"), (state["i"] + 1).alias("i"), F.when(new, F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"))

    return cut.select(
        F.col("conv").alias(conv_col), "part", "window", F.array_join(F.transform("told", lambda x: x["said"]), "").alias("text"),
        F.aggregate("told", nothing, mark, lambda s: s["spans"]).alias("loss"), "n_repeated",
    )


def read_turns() -> Column:
    """The new turns of a formatted window, as an array of (role, text)."""
    told = F.split("text", CLOSE)
    new = F.slice(told, F.col("n_repeated") + 1, F.size(told) - 1 - F.col("n_repeated"))

    def turn(x: Column) -> Column:
        head = F.substring_index(x, ">", 1)
        return F.struct(
            F.url_decode(F.substring(head, F.lit(len("<turn ") + 1), F.char_length(head))).alias("role"),
            unescape(F.substring(x, F.char_length(head) + 2, F.char_length(x))).alias("text"),
        )

    return F.transform(new, turn)


def read_loss() -> Column:
    """The texts of a formatted window that are trained on."""
    return F.transform("loss", lambda s: unescape(F.substring("text", s["start"] + 1, s["end"] - s["start"])))


def _joined(parts: DataFrame, by: list[str], order: list[str]) -> DataFrame:
    """One row per ``by`` with the texts of its rows put together in ``order``."""
    sums = ("n_turns", "formatted_chars")
    found = parts.groupBy(*by).agg(F.sort_array(F.collect_list(F.struct(*order, "turns", "loss"))).alias("p"), *(F.sum(c).alias(c) for c in sums))
    return found.select(*by, *(F.array_join(F.col("p")[c], "").alias(c) for c in ("turns", "loss")), *sums)


def digests(turns: DataFrame) -> DataFrame:
    """What the formatted windows of each conversation (conv_id, turn, role, text) hold, read back from them.

    A digest over a conversation needs it in one piece, but only long ones are sent on to be joined.
    """
    long = turns.filter(F.col("turn") >= PART_TURNS).select(F.col("conv_id").alias("_id")).distinct().checkpoint()
    given = F.broadcast(long) if long.count() <= FEW_IDS else long
    same = F.col("conv_id").eqNullSafe(F.col("_id"))

    def read(some: DataFrame, with_context: bool) -> DataFrame:
        windows = format_conversations(some, with_context=with_context)
        said = read_turns()
        parts = windows.select(
            "conv_id", "part", "window", F.size(said).alias("n_turns"), F.char_length("text").alias("formatted_chars"),
            F.array_join(F.transform(said, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "").alias("turns"),
            F.array_join(read_loss(), "").alias("loss"),
        )
        return _joined(parts, ["conv_id", "part"], ["window"])

    whole = read(turns.join(given, same, "left_anti"), False).drop("part")
    joined = _joined(read(turns.join(given, same, "left_semi"), True), ["conv_id"], ["part"])
    return whole.unionByName(joined).select(
        "conv_id", "n_turns", F.sha2("turns", 256).alias("turns_sha256"), F.char_length("loss").cast("bigint").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars",
    )
