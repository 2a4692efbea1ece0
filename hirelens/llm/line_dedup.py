"""Drop boilerplate: lines whose template recurs across unrelated documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.llm.common import broadcast_if_small, evaluated_once, text_key
from hirelens.plans.workspace import stored

# A line ends at a line break; sentences of a long line count as lines too, so
# that a passage is found wherever it was pasted.
LINE_END = r"(?<=\n)|(?<=[.!?] )"
LEADING_TOKENS = 3
# A whole token with a digit; it can only start where a token starts.
VARIABLE_TOKEN = r"(?<!\S)[^\s\d]*+\d\S*+"
# A template needs this many fixed tokens, or all tokens of a shorter line.
FIXED_TOKENS = 8
# Words of at least this many characters tell documents apart.
TELLING_WORD = 8
SKETCHED_WORDS = 128


def split_lines(text: Column) -> Column:
    """Lines and sentences of a text with their ends, so that joining them gives the text back."""
    return F.split(text, LINE_END)


def masked_tokens(line: Column) -> Column:
    """The line's tokens, with one common mark for every token that has a digit."""
    bare = F.btrim(line, F.lit(" \t\r\n"))
    # Most lines have no digit, and looking for one is far cheaper than replacing.
    return F.split(F.when(line.rlike(r"\d"), F.regexp_replace(bare, VARIABLE_TOKEN, "<*>")).otherwise(bare), " ")


def tree_node(tokens: Column) -> Column:
    """The node of the template tree that a line falls under: its token count, then its leading tokens."""
    return F.xxhash64(F.size(tokens), F.slice(tokens, 1, LEADING_TOKENS))


def line_templates(lines: DataFrame, min_documents: int) -> DataFrame:
    """The ``template`` of each ``line_key``, for ``lines`` with ``node``, ``tokens`` and ``sketch``.

    Within a node, a token is fixed if at least ``min_documents`` different texts have it
    at its position. All other positions are variable, so "posted by Ann for the team" and
    "posted by Bob for the team" share a template. At least half of a line's tokens must be
    fixed, and no fewer than ``FIXED_TOKENS``, or all in a shorter line; other lines have no
    template. A name that is itself common enough to be fixed gets a template of its own.
    """
    # A very common line is counted once here, however many documents hold it.
    texts = stored(
        lines.groupBy("line_key", "node", "tokens").agg(F.count_distinct("sketch").alias("texts")), "line-texts"
    )
    places = texts.select(
        "line_key", "node", "texts", F.size("tokens").alias("length"), F.posexplode("tokens").alias("position", "token")
    ).select("line_key", "node", "texts", "length", F.xxhash64("node", "position", "token").alias("place"))
    fixed = stored(
        places.groupBy("place").agg(F.sum("texts").alias("texts")).where(F.col("texts") >= min_documents).select("place"),
        "line-fixed-tokens",
    )
    enough = F.greatest(F.col("length") / 2, F.least(F.col("length"), F.lit(FIXED_TOKENS)))
    return (
        places.join(broadcast_if_small(fixed), "place")
        .groupBy("line_key", "node", "length")
        .agg(F.count("*").alias("fixed"), F.bit_xor("place").alias("places"))
        .where(F.col("fixed") >= enough)
        .select("line_key", F.xxhash64("node", "places").alias("template"))
    )


def word_sketch(text: Column) -> Column:
    """128 bits, as ``low`` and ``high``, that differ little between near copies of a document.

    Each of the document's longer words, up to ``SKETCHED_WORDS`` of them picked
    by their hashes, flips one bit. So a changed word changes two bits at most.
    """
    words = F.filter(F.split(text, r"\s+"), lambda w: F.length(w) >= TELLING_WORD)

    def bits(hashes: Column, half: int) -> Column:
        bit = lambda h: F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(h, F.lit(64)).cast("int"))
        own = F.filter(hashes, lambda h: F.bit_get(h, F.lit(6)) == half)
        return F.aggregate(own, F.lit(0).cast("long"), lambda flipped, h: flipped.bitwiseXOR(bit(h)))

    sketch = evaluated_once(
        F.slice(F.sort_array(F.array_distinct(F.transform(words, lambda w: F.xxhash64(w)))), 1, SKETCHED_WORDS),
        lambda h: F.when(F.size(h) > 0, F.struct(bits(h, 0).alias("low"), bits(h, 1).alias("high"))),
    )
    return F.coalesce(sketch, F.struct(F.xxhash64(text).alias("low"), F.xxhash64(text, F.lit(1)).alias("high")))


def unrelated(a: Column, b: Column) -> Column:
    """Whether two sketches are of documents that are no near copies of each other.

    Near copies share about four fifths of their longer words or more.
    """
    ones = lambda s: F.bit_count(s["low"]) + F.bit_count(s["high"])
    apart = F.bit_count(a["low"].bitwiseXOR(b["low"])) + F.bit_count(a["high"].bitwiseXOR(b["high"]))
    return apart * 3 > ones(a) + ones(b)


def recurring_templates(lines: DataFrame, min_documents: int) -> DataFrame:
    """Each ``template`` of ``lines`` that ``min_documents`` mutually unrelated documents hold.

    Each pass adds to a template's witnesses one document that is unrelated to
    all of them, and leaves out the templates that have none. So a group of near
    copies gives one witness, whatever its size.
    """
    texts = stored(lines.select("template", "sketch").distinct(), "line-template-texts")
    found = stored(texts.groupBy("template").agg(F.array(F.min("sketch")).alias("witnesses")), "line-witnesses")
    for _ in range(min_documents - 1):
        found = stored(
            texts.join(broadcast_if_small(found), "template")
            .where(F.forall("witnesses", lambda w: unrelated(w, F.col("sketch"))))
            .groupBy("template", "witnesses")
            .agg(F.min("sketch").alias("next"))
            .select("template", F.array_append("witnesses", F.col("next")).alias("witnesses")),
            "line-witnesses",
        )
    return found.select("template")


def drop_recurring_lines(
    docs: DataFrame,
    min_documents: int = 5,
    min_tokens: int = 5,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """``docs`` without the lines whose template recurs across unrelated documents.

    A template recurs if it is in at least ``min_documents`` unrelated documents.
    Copies and near copies of one document count as one, however many there are.
    So copies keep their own text for a later document-level step, but lose a
    passage that enough other documents hold too. Words that vary from document to
    document don't hide a template (see ``line_templates``).

    All rows and columns are returned. Lines of fewer than ``min_tokens`` tokens
    stay, as common phrases recur by chance; so does text written without spaces. A document made only of recurring
    lines keeps an empty text. Null and empty texts stay as they are.
    """
    text = F.col(text_column)
    # An inner explode would first filter by the array's size, computing the array again.
    lines = stored(
        docs.select(
            F.col(id_column).alias("doc_id"),
            text_key(text).alias("text_key"),
            word_sketch(text).alias("sketch"),
            split_lines(text).alias("lines"),
        )
        .select("doc_id", "text_key", "sketch", F.posexplode_outer("lines").alias("line_no", "line"))
        .select(
            "doc_id",
            "text_key",
            "sketch",
            "line_no",
            # A generator, as a filter would otherwise parse every line a second time.
            F.inline_outer(
                F.transform(
                    F.array(masked_tokens(F.col("line"))),
                    lambda t: F.when(F.size(t) >= min_tokens, F.struct(tree_node(t).alias("node"), t.alias("tokens"))),
                )
            ),
        )
        .where(F.col("node").isNotNull()),
        "line-nodes",
    )
    # Most nodes hold few lines: they go before tokens are compared and documents told apart.
    frequent = stored(
        lines.groupBy("node").count().where(F.col("count") >= min_documents).select("node"), "line-frequent"
    )
    lines = stored(
        lines.join(broadcast_if_small(frequent), "node").withColumn("line_key", F.xxhash64("node", "tokens")),
        "line-candidates",
    )
    templates = stored(line_templates(lines, min_documents), "line-templates")
    lines = stored(
        lines.select("doc_id", "text_key", "sketch", "line_no", "line_key").join(broadcast_if_small(templates), "line_key"),
        "line-templated",
    )
    recurring = recurring_templates(lines, min_documents)
    dropped = stored(
        lines.join(broadcast_if_small(recurring), "template")
        .groupBy(F.col("doc_id").alias("dropped_id"), F.col("text_key").alias("dropped_key"))
        .agg(F.collect_set("line_no").alias("dropped")),
        "line-dropped",
    )
    # The document travels as one value, so its columns can have any names.
    kept = F.filter(split_lines(F.col("doc")[text_column]), lambda _, i: ~F.array_contains("dropped", i))
    return (
        docs.select(F.struct("*").alias("doc"))
        .join(
            broadcast_if_small(dropped),
            F.col("doc")[id_column].eqNullSafe(F.col("dropped_id"))
            & (text_key(F.col("doc")[text_column]) == F.col("dropped_key")),
            "left",
        )
        .select(
            F.when(F.col("dropped").isNull(), F.col("doc"))
            .otherwise(F.col("doc").withField(text_column, F.array_join(kept, "")))
            .alias("doc")
        )
        .select("doc.*")
    )
