"""Removal of lines that another document, or an earlier line, has in nearly the same words.

Lines are compared in a normal form: lower case, with runs of anything but letters and
digits as one space.  Each different line gets a 64-bit SimHash of its words.  Lines whose
hashes differ in at most three bits agree on three of six blocks of bits, so lines are joined
on triples of blocks.  That finds long lines with small edits; in shorter ones a single word
moves more bits.  Lines are therefore also joined on runs of their own words, of which
edits in any two words leave one whole.  Candidates are then verified by their edit distance.
Linked lines form groups, of which the first occurrence stays.

Everything is made of column expressions.  The words of lines become rows, whose bits are
counted four at a time in the quarters of sixteen long integers.  Equal lines are counted
together, which leaves the majority as it is; only lines so frequent that their counters
overflow are made distinct and counted again.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.graph import components
from tessera.sources.steps import Versions, stored

#: Lines of fewer words are repeats only if they are equal in normal form.
LEAST_WORDS = 5
#: Bits in which SimHashes of linked lines may differ, and the blocks they are joined on.
DIFFER, BLOCKS = 3, ((0, 11), (11, 11), (22, 11), (33, 11), (44, 10), (54, 10))
#: Lines of fewer words aren't joined on SimHashes.  Edits in two of their words are found by
#: runs of words, and edits in three move far more than ``DIFFER`` bits.
HASHED_WORDS = 20
#: The share of a line's characters that edits may change, and of its words (two at least).
EDITS, WORD_EDITS = 0.1, 0.3
#: Lines of up to so many words are also joined on what is left without any one or two words.
FEW_WORDS = 10
#: The limit that edit distances are first computed with.
FEW_EDITS = 12
#: Longer lines are hashed in parts of this many words.  Counters hold twice as many.
PART = 16_383


def signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def majority(hashes: DataFrame, *by: str) -> DataFrame:
    """``by`` and ``simhash``, the bits set in more than half of each group's ``hash``;
    null for groups of more than twice ``PART`` rows."""
    ones = 0x0001000100010001
    counts = (F.try_sum(F.expr(f"shiftrightunsigned(hash, {i}) & {ones}L")).alias(f"c{i}") for i in range(16))
    bits = (f"shiftleft(shiftrightunsigned((c{i} + {ones}L * ({PART} - n div 2)) & {ones * (PART + 1)}L, 14), {i})" for i in range(16))
    return hashes.groupBy(*by).agg(F.count("*").alias("n"), *counts).select(*by, F.expr(f"if(n <= {2 * PART}, {' | '.join(bits)}, null)").alias("simhash"))


def normal_lines(docs: DataFrame) -> DataFrame:
    """``doc_id, version, line_no, line, key`` of all lines that have a letter or digit, in normal form."""
    text = F.regexp_replace(F.lower("text"), r"[^\p{L}\p{N}\n]+", " ")
    lines = docs.select("doc_id", "version", F.posexplode(F.split(text, "\n", -1)).alias("line_no", "line"))
    lines = lines.withColumn("line", F.trim("line"))
    return lines.where("line <> ''").withColumn("key", F.xxhash64("line"))


def long_lines(lines: DataFrame, words: int) -> DataFrame:
    """Those of ``lines`` that have at least so many words."""
    return lines.where(F.length("line") - F.length(F.replace("line", F.lit(" "), F.lit(""))) >= words - 1)


def part_hashes(lines: DataFrame) -> DataFrame:
    words = lines.select("key", F.posexplode(F.split("line", " ")).alias("at", "word"))
    return majority(words.select("key", F.expr(f"at div {PART}").alias("part"), F.xxhash64("word").alias("hash")), "key", "part")


def line_hashes(lines: DataFrame) -> DataFrame:
    """``key, simhash`` of each different line."""
    parts = stored(part_hashes(lines), "line-parts")
    frequent = stored(parts.where("simhash is null").select("key").distinct(), "frequent-lines")
    again = stored(part_hashes(lines.join(frequent, "key", "left_semi").select("key", "line").distinct()), "line-parts")
    parts = parts.join(frequent, "key", "left_anti").union(again)
    longer = stored(parts.where("part > 0").select("key").distinct(), "long-lines")
    joined = parts.join(longer, "key").select("key", F.col("simhash").alias("hash"))
    return parts.join(longer, "key", "left_anti").select("key", "simhash").union(majority(joined, "key"))


def word_runs(lines: DataFrame) -> DataFrame:
    """``key, run`` of each different line: hashes of which two lines share one if edits in
    at most two words, added and missing words included, make one from the other.

    Those are the first, middle and last third of the words, for the lengths that the other
    line can have, with the middle one also a word earlier and later.  Thirds of fewer than
    three words are too common; short lines have all their words but up to two instead.
    """
    few = """concat(array(xxhash64(words)), flatten(transform(sequence(0, n - 1), a -> transform(sequence(a, n - 1),
        b -> xxhash64(filter(words, (w, i) -> i <> a and i <> b))))))"""
    thirds = ", ".join(f"xxhash64(slice(words, {start}, {size}))" for size in ("n div 3", "(n - 2) div 3")
                       for start in ("1", f"-({size})", size, f"{size} + 1", f"{size} + 2"))
    least = FEW_WORDS - 1
    runs = lines.select("key", F.split("line", " ").alias("words")).withColumn("n", F.size("words")).select("key", F.expr(f"""array_distinct(case
        when n < {least} then {few} when n <= {FEW_WORDS} then concat({few}, array({thirds})) else array({thirds}) end)""").alias("runs"))
    return runs.dropDuplicates(["key"]).select("key", F.explode("runs").alias("run"))


def differing_parts(pairs: DataFrame) -> DataFrame:
    """``pairs`` with ``a_part`` and ``b_part``, what is left of the two different lines
    without the words that both start and end with.  Their edit distance is that of the lines."""
    def equal_words(a: str, b: str) -> str:
        return f"cast(array_position(zip_with({a}, {b}, (x, y) -> x <=> y), false) - 1 as int)"

    pairs = pairs.withColumns({f"{side}_list": F.split(f"{side}_line", " ") for side in "ab"})
    pairs = pairs.withColumn("start", F.expr(equal_words("a_list", "b_list")))
    pairs = pairs.withColumn("end", F.expr(f"least({equal_words('reverse(a_list)', 'reverse(b_list)')}, size(a_list) - start, size(b_list) - start)"))
    # Each word counts with the space after it, as an added word brings one along.
    return pairs.withColumns({f"{side}_part": F.expr(
        f"array_join(concat(slice({side}_list, start + 1, size({side}_list) - start - end), array('')), ' ')") for side in "ab"})


def verified(pairs: DataFrame, lines: DataFrame) -> DataFrame:
    """Those of ``pairs`` whose lines are nearly the same: few of their words and few of
    their characters differ.

    Words are compared first, each as one character made from its hash.  Where even the
    longest words in place of the differing ones would be few enough characters, that
    settles it, so characters are hardly ever compared in long lines."""
    held = Versions("line-pairs"), Versions("line-keys"), Versions("lines"), Versions("near-pairs")
    pairs = held[0].next(pairs)
    wanted = held[1].next(pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct())
    split = F.split("line", " ")
    texts = held[2].next(lines.select("key", "line").join(wanted, "key", "left_semi").dropDuplicates(["key"]).withColumns({
        "words": F.array_join(F.transform(split, lambda w: F.char(F.pmod(F.xxhash64(w), F.lit(255)) + 1)), ""),
        "size": F.length("line"), "widest": F.array_max(F.transform(split, F.length))}))

    def sides(pairs: DataFrame, *columns: str) -> DataFrame:
        left, right = (texts.select(F.col("key").alias(side), *[F.col(c).alias(f"{side}_{c}") for c in columns]) for side in "ab")
        return pairs.join(left, "a").join(right, "b")

    def within(a: str, b: str, most: str) -> str:
        """Edit distance of up to ``most``, or -1; its cost grows with the limit, so a low one is tried first."""
        return f"coalesce(nullif(levenshtein({a}, {b}, least({FEW_EDITS}, {most})), -1), levenshtein({a}, {b}, {most}))"

    most = f"greatest(2, cast(floor({WORD_EDITS} * greatest(length(a_words), length(b_words))) as int))"
    few = f"cast(floor({EDITS} * greatest(a_size, b_size)) as int)"
    near = held[3].next(sides(pairs, "words", "size", "widest").where(F.expr(f"abs(a_size - b_size) <= {few}"))
                        .withColumn("differ", F.expr(within("a_words", "b_words", most))).where("differ >= 0")
                        .select("a", "b", F.expr(f"differ * (greatest(a_widest, b_widest) + 1) <= {few}").alias("sure")))
    close = differing_parts(sides(near.where("not sure"), "line", "size")).where(F.expr(f"{within('a_part', 'b_part', few)} >= 0"))
    links = stored(near.where("sure").select("a", "b").union(close.select("a", "b")), "line-links")
    for table in held:
        table.drop()
    return links


def similar_hashes(lines: DataFrame) -> DataFrame:
    """Pairs ``a, b`` of keys of different lines whose SimHashes are nearly the same."""
    distinct = stored(line_hashes(long_lines(lines, HASHED_WORDS)), "line-hashes")
    first = stored(distinct.groupBy("simhash").agg(F.min("key").alias("key"), F.count("*").alias("n")), "simhashes")
    same = distinct.join(first.where("n > 1").select("simhash", F.col("key").alias("b")), "simhash").where("key <> b").select(F.col("key").alias("a"), "b")
    masks = [signed(sum(((1 << size) - 1) << at for at, size in pair)) for pair in combinations(BLOCKS, len(BLOCKS) - DIFFER)]
    dealt = first.select("simhash", F.explode(F.array(*(F.lit(m).cast("long") for m in masks))).alias("mask"))
    one, two = dealt.alias("one"), dealt.alias("two")
    near = one.join(two, F.expr("one.mask = two.mask and (one.simhash & one.mask) = (two.simhash & two.mask)")).where(
        F.expr(f"one.simhash < two.simhash and bit_count(one.simhash ^ two.simhash) <= {DIFFER}")).select(
        F.col("one.simhash").alias("x"), F.col("two.simhash").alias("y")).distinct()
    for side, name in (("x", "a"), ("y", "b")):
        near = near.join(first.select(F.col("simhash").alias(side), F.col("key").alias(name)), side)
    return near.select("a", "b").union(same)


def similar_lines(lines: DataFrame) -> DataFrame:
    """``key, component`` of the different lines that are nearly the same as another one,
    directly or through others.

    Lines that share a run are first compared with the smallest of them.  Most are then in
    one group already, through this run or another, and pairs are compared only between
    different groups.
    """
    run = Window.partitionBy("run")
    shared = stored(word_runs(lines).withColumns({"first": F.min("key").over(run), "last": F.max("key").over(run)}).where("first < last").drop("last"), "word-runs")
    links = verified(similar_hashes(lines).union(shared.where("first < key").select(F.col("key").alias("a"), F.col("first").alias("b"))).distinct(), lines)
    groups = stored(components(links), "line-groups")
    known = groups.select(F.col("node").alias("key"), F.col("component").alias("to"))
    members = shared.where("first < key").join(known, "key", "left").select("run", "key", F.coalesce("to", "key").alias("to"))
    members = members.withColumns({"least": F.min("to").over(run), "most": F.max("to").over(run)}).where("least < most")
    members = stored(members.select("run", "key", "to"), "word-runs")
    one, two = members.alias("one"), members.alias("two")
    rest = one.join(two, F.expr("one.run = two.run and one.key < two.key and one.to <> two.to")).select(
        F.col("one.key").alias("a"), F.col("two.key").alias("b")).distinct()
    joined = components(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).union(verified(rest, lines)))
    return stored(joined, "line-groups").select(F.col("node").alias("key"), "component")


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated lines taken out of ``text``, and ``n_lines`` and
    ``n_removed``.

    Of lines that are equal or nearly so in normal form, the one in the smallest ``doc_id``
    (null last) and earliest in its text stays.  Lines of fewer than ``LEAST_WORDS`` words
    go only if they are equal, and lines without letters and digits always stay.  Null
    texts stay null and have no lines; repeated rows lose the same lines.
    """
    columns = [c for c in docs.columns if c not in ("n_lines", "n_removed")]
    marked = docs.select(F.struct(*(c for c in columns if c != "text")).alias("row"), F.col("text").cast("string").alias("text"), F.coalesce(
        F.col("doc_id").cast("long"), F.lit((1 << 63) - 1)).alias("line_doc")).withColumn("line_version", F.xxhash64("text"))
    read = marked.select(F.col("line_doc").alias("doc_id"), F.col("line_version").alias("version"), "text")
    lines = stored(normal_lines(read), "normal-lines")
    member = lines.join(similar_lines(long_lines(lines, LEAST_WORDS)), "key", "left").select("doc_id", "version", "line_no", F.coalesce("component", "key").alias("component"))
    first = member.groupBy("component").agg(F.min(F.struct("doc_id", "version", "line_no")).alias("first"), F.count("*").alias("n")).where("n > 1")
    repeats = (member.join(first, "component").where(F.struct("doc_id", "version", "line_no") != F.col("first"))
               .groupBy(F.col("doc_id").alias("line_doc"), F.col("version").alias("line_version")).agg(F.collect_set("line_no").alias("gone")))
    repeats = stored(repeats, "repeated-lines")
    # What stands between removed lines, cut from lines that are split once.
    kept = F.expr("""transform(array(struct(split(text, '\\n', -1) as lines, concat(array(-1), array_sort(gone), array(size(split(text, '\\n', -1)))) as cuts)),
        x -> flatten(transform(sequence(1, size(x.cuts) - 1), i -> slice(x.lines, x.cuts[i - 1] + 2, x.cuts[i] - x.cuts[i - 1] - 1))))[0]""")
    n_lines = F.when(F.col("text").isNull(), 0).otherwise(F.size(F.split("text", "\n", -1)))
    n_removed = F.when(F.col("gone").isNull(), 0).otherwise(F.size("gone"))
    text = F.when(F.col("gone").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    return marked.join(repeats, ["line_doc", "line_version"], "left").select(
        *((text if c == "text" else F.col("row").getField(c)).alias(c) for c in columns), n_lines.cast("long").alias("n_lines"), n_removed.cast("long").alias("n_removed"))
