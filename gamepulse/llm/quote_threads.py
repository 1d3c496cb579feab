"""Conversations from messages that quote one another.

Mail and forum replies repeat what they answer behind ``>`` marks, one more for each level. Each message
is cut into runs of lines at one level, and those into paragraphs. Runs and paragraphs are normalised and
hashed. Equal hashes link what a reply quotes to the messages that say it, so a quote may be whole,
trimmed to some paragraphs, or taken from several messages. What a passage answers in turn only chooses
between messages that say the same. Following the links gives each message its conversation and its
place there, and the texts are left without quotes.

All steps are joins and column functions. No conversation is gathered in one task: links are followed
by doubling their length, in as many rounds as the logarithm of the longest conversation.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gamepulse.llm.common import written
from gamepulse.llm.components import components

#: What stands for one quote mark at the beginning of a line, and what stands around the line's text.
MARK, EDGE = "\x01", "\x02"


def own_text(text: Column) -> Column:
    """The text's lines without quote marks."""
    return F.trim(F.substring(F.regexp_replace(F.concat(F.lit("\n"), text), r"\n[ \t]?>[^\n]*", ""), 2, 2**31 - 1))


def normalised(text: Column) -> Column:
    """Text that survives quoting: lower case, white space and line breaks made alike."""
    return F.trim(F.regexp_replace(F.lower(text), r"\s+", " "))


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def level_runs(text: Column) -> Column:
    """The text's runs of lines at one quote level, however deep, as level and text without marks."""
    marked = F.regexp_replace(F.translate(text, MARK + EDGE, ""), r"(?md)(?:^|\G)[ \t]?>", MARK)
    # A quoted line has its marks on both sides, so that lines of one level can be told from those of others.
    marked = F.regexp_replace(marked, rf"(?md)^({MARK}+)([^\n]*)", f"$1{EDGE}$2{EDGE}$1")
    marked = F.regexp_replace(marked, rf"{EDGE}({MARK}+)\n\1{EDGE}", "\n")
    parts = F.split(marked, rf"(?<={MARK})\n|\n(?={MARK})")
    return F.filter(F.transform(parts, lambda part: F.struct(
        F.greatest(F.instr(part, EDGE) - 1, F.lit(0)).alias("level"), F.translate(part, MARK + EDGE, "").alias("text"))),
        lambda run: F.trim(run["text"]) != "")


def hashed(text: Column) -> Column:
    """Hash and length of a text, normalised."""
    return bound(normalised(text), lambda known: F.struct(F.xxhash64(known).alias("hash"), F.length(known).alias("length")))


def paragraphs(text: Column) -> Column:
    """Hash and length of each paragraph."""
    return F.filter(F.transform(F.split(text, r"\n[ \t\r]*\n"), hashed), lambda found: found["length"] > 0)


def passages(text: Column) -> Column:
    """Level, hash, paragraphs and context of the text's own runs and of those it quotes, at every level.

    The context is the last paragraph of what the run answers: a run one level deeper that stands right
    before it, or else right after it. It is 0 if there is none.
    """
    runs = F.transform(level_runs(text), lambda run: F.struct(
        run["level"].alias("level"), hashed(run["text"]).alias("whole"), paragraphs(run["text"]).alias("paragraphs")))

    def with_context(found: Column) -> Column:
        def context(run: Column, at: Column) -> Column:
            answered = [F.when(F.get(found, at + step)["level"] == run["level"] + 1,
                               F.element_at(F.get(found, at + step)["paragraphs"], -1)["hash"]) for step in (-1, 1)]
            return F.struct(run["level"].alias("level"), run["whole"].alias("whole"),
                            run["paragraphs"].alias("paragraphs"),
                            F.coalesce(*answered, F.lit(0).cast("bigint")).alias("context"))

        return F.transform(found, context)

    return F.filter(bound(runs, with_context), lambda run: run["whole"]["length"] > 0)


def quoted_messages(parsed: DataFrame) -> DataFrame:
    """(message_id, quotes, nested): the earlier messages that each message quotes, in ascending order.

    ``quotes`` are those it quotes directly, ``nested`` those that only stand inside its quotes.

    A run, or a paragraph of it, links to the message that says it, if that is the only one, or the only one that
    says it in answer to the same. Where many say it, as with a greeting or a plain "Yes.", only several paragraphs
    together can link, if one message says them all and they are at least half of the run.
    """
    runs = parsed.select("message_id", "text_hash", F.posexplode("passages").alias("run", "found")).select(
        "message_id", "text_hash", "run", "found.*")
    said = (runs.filter("level = 0")
            .select("message_id", "context", F.explode(F.array_distinct(F.concat(
                F.array("text_hash", "whole.hash"), F.col("paragraphs.hash")))).alias("hash"))
            .groupBy("hash", "context").agg(F.min("message_id").alias("near"), F.max("message_id").alias("last")))
    said = written(said, "quote-sources")
    # One row per hash, found before the join: a text that thousands have sent stays one row.
    anywhere = said.groupBy("hash").agg(F.min("near").alias("first"), F.max("last").alias("last"))
    answers = said.filter("context != 0").select("hash", "context", "near", (F.col("near") == F.col("last")).alias("only_answer"))
    several = F.size("paragraphs") > 1
    pieces = F.concat(F.array(F.struct(F.lit(True).alias("all"), F.col("whole.hash").alias("hash"),
                                       F.col("whole.length").alias("length"))),
                      F.when(several, F.transform("paragraphs", lambda part: F.struct(
                          F.lit(False).alias("all"), part["hash"].alias("hash"), part["length"].alias("length"))))
                      .otherwise(F.array()))
    quoted = runs.filter("level > 0").select("message_id", "run", "level", "context", F.col("whole.length").alias("size"),
                                             F.inline(pieces))
    matched = (quoted.join(anywhere, "hash").filter(F.col("first") < F.col("message_id"))
               .join(answers, ["hash", "context"], "left")
               .select("message_id", "run", "level", "size", "all", "length",
                       ((F.col("first") == F.col("last"))
                        | F.coalesce(F.col("only_answer") & (F.col("near") < F.col("message_id")), F.lit(False))).alias("only"),
                       F.when(F.col("near") < F.col("message_id"), F.col("near")).otherwise(F.col("first"))
                       .alias("original")))
    return (matched.repartition("message_id").groupBy("message_id", "run", "original")
            .agg(F.max(F.col("all") & F.col("only")).alias("all"), F.max("only").alias("only"),
                 F.sum(F.when(~F.col("all"), F.col("length"))).alias("held"), F.count_if(~F.col("all")).alias("parts"),
                 F.first("size").alias("size"), F.first("level").alias("level"))
            .filter(F.col("only") | (F.col("parts") > 1) & (2 * F.col("held") >= F.col("size")))
            .groupBy("message_id", "run")
            .agg(F.first("level").alias("level"), F.max(F.when(F.col("all"), F.col("original"))).alias("one"),
                 F.collect_set("original").alias("some"))
            .withColumn("found", F.when(F.col("one").isNotNull(), F.array("one")).otherwise(F.col("some")))
            .groupBy("message_id")
            .agg(*[F.array_sort(F.array_distinct(F.flatten(F.collect_list(F.when(at, F.col("found")))))).alias(name)
                   for name, at in (("quotes", F.col("level") == 1), ("nested", F.col("level") > 1))])
            .withColumn("nested", F.array_except("nested", "quotes")))


def followed(parents: DataFrame) -> DataFrame:
    """(message_id, up, depth): where the way over ``parent`` ends for each message, and how many links it has."""
    # ``up`` is an earlier message, ``depth`` links away; each round looks where that one points.
    placed = parents.select("message_id", F.col("parent").alias("up"), F.lit(1).alias("depth"))
    while True:
        above = placed.select(F.col("message_id").alias("up"), F.col("up").alias("_up"), F.col("depth").alias("_depth"))
        placed = written(placed.join(above, "up", "left").select(
            "message_id", F.coalesce("_up", "up").alias("up"),
            (F.col("depth") + F.coalesce("_depth", F.lit(0))).alias("depth"), F.col("_up").isNotNull().alias("moved")),
            "quote-depths")
        moved = placed.filter("moved").limit(1).count()
        placed = placed.drop("moved")
        if not moved:
            return placed


def threads(messages: DataFrame, message_id: str = "message_id", text: str = "text") -> DataFrame:
    """(message_id, conversation_id, reply_to, depth, text, quotes, nested) for each message.

    Message ids are integers that ascend as messages are sent. ``quotes`` are the earlier messages that it
    quotes directly, ``nested`` those that only stand inside its quotes; of several with the same text, only one
    that answers the same counts. ``reply_to`` is the latest of ``quotes``, or of ``nested`` if no direct quote
    was found, and null if there is neither. A quote needs at least one whole paragraph to be found. A conversation
    is all that quotes of any level connect, named by its first message. ``depth`` counts the longest way of quotes
    to a message that quotes none. In its order, messages follow
    all that they quote. ``text`` is what the author wrote.

    Missing texts are empty. Of rows that repeat an id, the one with the least text counts. Rows without
    an id are left out. An empty table gives an empty result.
    """
    parsed = written(
        messages.filter(F.col(message_id).isNotNull())
        .groupBy(F.col(message_id).cast("bigint").alias("message_id"))
        .agg(F.coalesce(F.min(text), F.lit("")).alias("_text"))
        .select("message_id", own_text(F.col("_text")).alias("text"), passages(F.col("_text")).alias("passages"))
        .withColumn("text_hash", F.xxhash64(normalised(F.col("text")))), "quotes")
    links = written(quoted_messages(parsed).withColumn("reply_to", F.coalesce(F.array_max("quotes"), F.array_max("nested"))),
                    "quote-links")
    several = links.select("message_id", F.concat("quotes", "nested").alias("all")).filter(F.size("all") > 1).select(
        "message_id", F.explode("all").alias("quoted"))

    # The way over ``reply_to`` is not always the longest: a message comes after everything that it quotes. Whoever
    # quotes a deeper message follows that one instead, and all ways are measured again, whatever their length.
    parents = links.select("message_id", F.col("reply_to").alias("parent"))
    while True:
        placed = followed(parents)
        known = placed.select(F.col("message_id").alias("quoted"), F.col("depth").alias("before"))
        deepest = several.join(known, "quoted").groupBy("message_id").agg(F.max(F.struct("before", "quoted")).alias("deepest"))
        better = written(deepest.join(placed, "message_id").filter("deepest.before >= depth").select(
            "message_id", F.col("deepest.quoted").alias("better")), "quote-parents")
        if not better.limit(1).count():
            break
        parents = written(parents.join(better, "message_id", "left").select(
            "message_id", F.coalesce("better", "parent").alias("parent")), "quote-parents")

    # Messages that quote several others connect the conversations of all of them.
    tops = placed.select(F.col("message_id").alias("quoted"), F.col("up").alias("top"))
    joined = components(several.join(placed.select("message_id", F.col("up").alias("a")), "message_id")
                        .join(tops, "quoted", "left").select("a", F.coalesce("top", "quoted").alias("b")))
    return (parsed.select("message_id", "text").join(links, "message_id", "left")
            .join(placed, "message_id", "left").withColumn("node", F.coalesce("up", "message_id"))
            .join(joined, "node", "left")
            .select("message_id", F.coalesce("component", "node").alias("conversation_id"), "reply_to",
                    F.coalesce("depth", F.lit(0)).alias("depth"), "text",
                    *[F.coalesce(name, F.array().cast("array<bigint>")).alias(name) for name in ("quotes", "nested")]))
