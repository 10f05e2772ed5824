"""Fill-in-the-middle examples: texts cut at line ends and put in another order.

One regular expression a row does the cutting.  ``regexp_count`` gives the number
of lines, two numbers drawn from the document's id pick the cuts, and a pattern
that counts lines with possessive groups matches the whole text at once.  Its
three groups go straight into the new order, so the text is searched once more and
never split into an array of lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

LINE = r"[^\n]*\n|[^\n]+"


def draws(key: str | Column, seed: int, count: int = 4) -> list[Column]:
    """Numbers from 0 to 2**32 - 1 that depend on ``seed`` and ``key`` alone."""
    key = F.col(key) if isinstance(key, str) else key
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(count)]


def restored_text(output: str | Column, form: str | Column) -> Column:
    """The original text of an example, from its output and form alone."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    orders = {"psm": (1, 3, 2), "spm": (2, 3, 1)}
    rebuilt = [(name, F.concat(*(F.get(parts, F.lit(i)) for i in order))) for name, order in orders.items()]
    return F.when(form == rebuilt[0][0], rebuilt[0][1]).when(form == rebuilt[1][0], rebuilt[1][1]).otherwise(output)


def infilling_examples(
    docs: DataFrame, text: str = "text", key: str = "doc_id", seed: int = 7, percent: int = 100, suffix_first: int = 50, into: str = "example"
) -> DataFrame:
    """Add the struct ``into`` with one training example of each text.

    ``n`` is the number of lines, a last line without a line feed included.
    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle,
    in ``suffix_first`` percent of the examples) or ``plain``.  ``output`` is the
    text in that order, each part behind its mark.  ``prefix_chars`` and
    ``middle_chars`` count code points and are null for ``plain``.

    ``percent`` of the texts are cut.  The others are ``plain``, as are empty texts
    and texts that hold one of the marks.  A null text counts as empty, rows of
    equal ``key`` are cut at the same lines if their texts have as many, and a null
    key is a key like others.
    """
    first, second, chance, order = draws(key, seed)
    whole = F.coalesce(F.col(text), F.lit(""))
    marked = F.lit(False)
    for mark in (PREFIX, SUFFIX, MIDDLE):
        marked = marked | F.contains(whole, F.lit(mark))
    plain = (whole == "") | marked | (chance % 100 >= percent)
    form = F.when(plain, "plain").when(order % 100 < suffix_first, "spm").otherwise("psm")
    n = F.regexp_count(whole, F.lit(LINE)).cast("long")

    row, count, kind = "_row", "_n", "_form"
    cut = docs.select(F.struct("*").alias(row), whole.alias("_text"), form.alias(kind), n.alias(count), first.alias("_a"), second.alias("_b"))
    low, high = (f(F.col("_a") % (F.col(count) + 1), F.col("_b") % (F.col(count) + 1)) for f in (F.least, F.greatest))
    lines = [F.concat(F.lit(f"((?:{LINE}){{"), size.cast("string"), F.lit("}+)")) for size in (low, high - low)]
    pattern = F.concat(F.lit(r"\A"), *lines, F.lit(r"((?s:.*+))\z"))
    placed = F.when(F.col(kind) == "spm", f"{SUFFIX}$3{PREFIX}$1{MIDDLE}$2").otherwise(f"{PREFIX}$1{SUFFIX}$3{MIDDLE}$2")
    output = F.when(F.col(kind) == "plain", F.col("_text")).otherwise(F.regexp_replace("_text", pattern, placed))

    def behind(mark: str, end: str | None) -> Column:
        begin = F.locate(mark, F.col("_output")) + len(mark)
        stop = F.length("_output") + 1 if end is None else F.locate(end, F.col("_output"))
        return F.when(F.col(kind) != "plain", stop - begin).cast("long")

    prefix_end = F.when(F.col(kind) == "spm", behind(PREFIX, MIDDLE)).otherwise(behind(PREFIX, SUFFIX))
    example = F.struct(
        F.col(count).alias("n"), F.col(kind).alias("form"), prefix_end.alias("prefix_chars"),
        behind(MIDDLE, None).alias("middle_chars"), F.col("_output").alias("output"),
    )
    kept = [F.col(f"{row}.`{c}`") for c in docs.columns if c != into]
    return cut.withColumn("_output", output).select(*kept, example.alias(into))
