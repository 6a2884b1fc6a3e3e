"""Removing repeated and nearly repeated lines by an exact set-similarity join, in DataFrame functions alone.

1. Each line's tokens are sorted from rare to common. Two similar lines must then share a token within
   a prefix of each, and even a run of adjacent tokens within a longer one, since a token that only
   one of them has can interrupt few runs. Prefixes are joined on such runs: by single tokens, every
   line would meet a fixed share of the whole corpus. The commoner its first token, the longer a run is.
2. Copies of a line are merged first, so boilerplate enters the join once.
3. Each line is verified against its *leader*: the line that was most often the first to have its runs.
   That settles a large family of variants without pairing its members.
4. The lines left over meet all earlier ones that share a run. A pair must pass filters on length, on
   the run's positions and on a bitmap of the tokens before its similarity is computed. Where many lines
   share a run, they are met in ever larger portions, and a line stops looking once it has a match.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_max,
    array_position,
    bit_xor,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    contains,
    explode,
    expr,
    floor,
    get,
    greatest,
    inline,
    isnotnull,
    isnull,
    lag,
    least,
    lit,
    log,
    lower,
    pmod,
    posexplode,
    sequence,
    shiftrightunsigned,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from aidlens.llm.corpus import (
    FINDINGS_BROADCAST_BYTES,
    join_findings,
    row_key,
    select_texts,
)
from aidlens.operators.joins import skew_aware_join, broadcast_if_small
from aidlens.operators.partitioning import (
    repartition_small_input,
    task_count,
    with_global_row_number,
)
from aidlens.sources.inputs import constant_array
from aidlens.workspace import materialize, materialize_result, release_shuffles

_CHUNK_GROWTH_FACTOR = 64

# Lengths fall into a circle of classes by their logarithm. Those of similar lines are at most so many apart.
_LENGTH_BUCKETS = 64
_MAX_BUCKET_DISTANCE = 5

# A run has two tokens, a third if its first is half as common as the average, and a fourth if four times as common.
_RUN_LENGTHS = (2, 3, 4)
_LONGER_RUN_KEYS = (-1 << 32, 2 << 32)

# Every token of a line flips one of 256 bits, held in these columns.
_BITMAP_COLUMNS = ("bits_0", "bits_1", "bits_2", "bits_3")

# Runs that would overload a task are spotted in one line of so many. That only decides where work is done.
_SPOT_CHECK_LINES = 64


@dataclass(frozen=True)
class LineDeduplicator:
    """Removes each line whose token set has a Jaccard similarity of ``threshold`` or more to an earlier line's.

    Lines end at line feeds, and tokens are the lower-cased words between ASCII white space. Earlier
    means in a document with a smaller id, null first, or higher up in the same one; it does not matter
    whether that line is itself removed. Lines without tokens always stay, as do null and empty texts.
    Rows equal in id and text count as one document and are cleaned alike; different texts under one
    id are ordered by their hash.

    Tokens are counted in ``rarity_buckets`` hash buckets, which bounds the table sent to the tasks.
    Any order of tokens gives the same result, so a collision costs only time.
    """

    threshold: float = 0.8
    rarity_buckets: int = 2**15

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError(
                f"The threshold must be above 0 and at most 1, not {self.threshold}"
            )

    def report(self, documents: DataFrame) -> DataFrame:
        """For each row: ``doc_id``, the remaining ``text``, and the ``removed_lines`` by number from 0."""
        cleaned = self._cleaned(documents.select("doc_id", "text"))
        return cleaned.select(
            "document.doc_id",
            "text",
            coalesce("removed", array()).alias("removed_lines"),
        )

    def deduplicate(self, documents: DataFrame) -> DataFrame:
        """The documents with their remaining ``text``, except those that lose every line with a token."""
        kept = self._cleaned(documents).filter(
            isnull("removed") | col("text").rlike(r"\S")
        )
        return kept.select(
            col("document").withField("text", col("text")).alias("document")
        ).select("document.*")

    def _cleaned(self, documents: DataFrame) -> DataFrame:
        removals = materialize_result(
            documents.sparkSession,
            lambda: self._removals(repartition_small_input(select_texts(documents))),
        )
        marked = join_findings(documents, removals, "left", FINDINGS_BROADCAST_BYTES)
        split = marked.withColumn(
            "lines", when(isnotnull("removed"), F.split("document.text", "\n"))
        )
        remaining = expr(
            "transform(array_except(sequence(0, size(lines) - 1), removed), line -> lines[line])"
        )
        # A filter on a plain column would be rewritten to split the text again for each of its lines.
        return split.withColumn(
            "text",
            explode(array(coalesce(array_join(remaining, "\n"), "document.text"))),
        )

    def _removals(self, texts: DataFrame) -> DataFrame:
        """By ``row_key``, the numbers of the ``removed`` lines."""
        coded = materialize(_hash_lines(texts)).filter("size > 0")
        numbering = _Numbering(texts, coded)
        lines = numbering.add_ids(coded)
        copies = materialize(_find_exact_duplicates(lines))
        ordered = _exclude_lines(lines, copies).withColumn(
            "keys", self._rarest_first(coded)
        )
        release_shuffles(texts.sparkSession)
        shared = materialize_result(
            texts.sparkSession, lambda: self._shared_entries(ordered)
        )

        followers = shared.filter("line_id > first_id")
        settled = materialize_result(
            texts.sparkSession,
            lambda: self._verified(_assign_leaders(followers), numbering),
        )
        entries = materialize_result(
            texts.sparkSession, lambda: _unresolved_entries(shared, settled, lines)
        )
        return numbering.by_document(
            copies.union(self._settle_the_rest(entries, settled, numbering))
        )

    def _rarest_first(self, lines: DataFrame) -> Column:
        """A line's ``codes``, sorted by the binary logarithm of their bucket's count over the average count."""

        def bucket(code: Column) -> Column:
            return pmod(code, lit(self.rarity_buckets))

        counted = lines.select(explode("codes")).groupBy(bucket(col("col")))
        counts = dict(counted.count().collect())
        total = sum(counts.values())
        classes = {
            number: math.floor(math.log2(count * len(counts) / total))
            for number, count in counts.items()
        }
        by_bucket = constant_array(
            [classes.get(number, 0) << 32 for number in range(self.rarity_buckets)],
            "long",
        )
        # An array that cannot hold nulls is sorted as plain numbers.
        return sort_array(
            transform(
                "codes", lambda code: coalesce(by_bucket[bucket(code)] + code, lit(0))
            )
        )

    def _entries(self, lines: DataFrame) -> DataFrame:
        """A hash of the ``run`` that starts at each ``rank`` of a prefix. Runs are cut short by the line's end.

        These rows are most of what is shuffled, so they are kept narrow: ``member`` is the line's id
        followed by a class of its length.
        """
        length_class = (
            floor(
                log("size") * (_MAX_BUCKET_DISTANCE / math.log(1.001 / self.threshold))
            )
            % _LENGTH_BUCKETS
        )
        members = lines.withColumn(
            "member", col("line_id") * _LENGTH_BUCKETS + length_class
        )
        ranks = sequence(lit(0), least(self._last_rank(), col("size") - 1).cast("int"))
        first, second, *further = (
            get("keys", col("rank") + step) for step in range(max(_RUN_LENGTHS))
        )
        tokens = [
            first,
            second,
            *(
                when(first >= key, token)
                for key, token in zip(_LONGER_RUN_KEYS, further)
            ),
        ]
        run = xxhash64(*tokens[: self._longest_run()])
        ranked = members.select("member", "keys", explode(ranks).alias("rank"))
        return ranked.select(shiftrightunsigned(run, 16).alias("run"), "member", "rank")

    def _shared_entries(self, lines: DataFrame) -> DataFrame:
        """The entries of the runs that several lines have, with the number of these ``members``, the first and last.

        Runs with over a quarter of a task's share are few. They are not shuffled, but summed up where they lie.
        Two or three lines often share a run by chance, so each keeps it only if another has a length that could match.
        """
        spotted = materialize(
            self._entries(lines.filter(f"digest % {_SPOT_CHECK_LINES} = 0")).select(
                "run"
            )
        )
        too_many = max(
            spotted.count() / (4 * task_count(lines.sparkSession)), _SPOT_CHECK_LINES
        )
        hot = [
            run
            for run, _ in spotted.groupBy("run")
            .count()
            .filter(col("count") > too_many)
            .collect()
        ]

        entries = self._entries(lines)
        of_run = Window.partitionBy("run")
        sums = {
            "first": F.min("member"),
            "last": F.max("member"),
            "members": F.count("*"),
        }
        sums["mixed"] = bit_xor("member")
        summed = entries.filter(~col("run").isin(hot)).withColumns(
            {name: sums[name].over(of_run) for name in sums}
        )
        other = "if(member = first, last, first)"
        fits_other = _length_filter_sql("member", other)
        fits_third = _length_filter_sql("member", f"(mixed ^ member ^ {other})")
        shared = summed.filter(
            f"first < last and (members > 3 or {fits_other} or members = 3 and {fits_third})"
        )
        crowded = entries.filter(col("run").isin(hot))
        totals = crowded.groupBy("run").agg(*[sums[name].alias(name) for name in sums])
        both = shared.union(crowded.join(broadcast(totals), "run"))
        names = {"member": "line_id", "first": "first_id", "last": "last_id"}
        ids = [
            f"{member} div {_LENGTH_BUCKETS} as {name}"
            for member, name in names.items()
        ]
        return both.selectExpr("run", "rank", "members", *ids)

    def _settle_the_rest(
        self, entries: DataFrame, settled: DataFrame, numbering: "_Numbering"
    ) -> DataFrame:
        """Add every other line with an earlier match to the ``settled`` ones. The last portion is all lines."""
        in_crowds = entries.filter(col("members") > _CHUNK_GROWTH_FACTOR)
        one_in = in_crowds.agg(F.max("members")).first()[0] or _CHUNK_GROWTH_FACTOR
        while one_in > 1:
            one_in = math.ceil(one_in / _CHUNK_GROWTH_FACTOR)
            searched = in_crowds if one_in > 1 else entries
            portion = searched.filter(
                f"precedes_a_probe and xxhash64(line_id) % {one_in} = 0"
            )
            met = (
                _select_probe_entries(searched, settled)
                .alias("a")
                .join(portion.alias("b"), expr(self._could_match()))
            )
            pairs = met.selectExpr("a.line_id", "b.line_id as other_id").distinct()
            settled = materialize(
                settled.union(self._verified(pairs, numbering).distinct())
            )
        return settled

    def _verified(self, pairs: DataFrame, numbering: "_Numbering") -> DataFrame:
        """The ``line_id`` of the pairs that are similar. Only their lines are split into tokens again."""
        pairs = materialize(pairs)
        found = numbering.contents(
            pairs.selectExpr("explode(array(line_id, other_id)) as line_id").distinct()
        )
        earlier = materialize(pairs.select("other_id").distinct())
        partners = found.toDF("other_id", "other").join(
            _maybe_broadcast(earlier), "other_id"
        )
        compared = skew_aware_join(
            found.join(_maybe_broadcast(pairs), "line_id"),
            materialize(partners),
            ["other_id"],
            "left",
        )
        sets = struct(_token_set("content").alias("a"), _token_set("other").alias("b"))
        # Through a generator the lines are split once, not again for each mention in the filter.
        split = compared.select("line_id", inline(array(sets)))
        similar = split.filter(
            f"size(array_intersect(a, b)) >= {self._needed_overlap('size(a)', 'size(b)')}"
        )
        return similar.select("line_id")

    def _could_match(self) -> str:
        """Holds for the entries of the first run that a line ``a`` shares with a similar, earlier line ``b``."""
        needed = self._needed_overlap("a.size", "b.size")
        length = f"least(a.size, b.size) >= {needed}"
        # The shared tokens before the run must all have been parted by unshared ones.
        shared_before = f"least(a.rank, b.rank, {self._longest_run() - 1} * (a.size + b.size - 2 * {needed}))"
        position = (
            f"{shared_before} + least(a.size - a.rank, b.size - b.rank) >= {needed}"
        )
        differing = " + ".join(
            f"bit_count(a.{part} ^ b.{part})" for part in _BITMAP_COLUMNS
        )
        bitmap = f"({differing} <= a.size + b.size - 2 * {needed}) is not false"
        first = "(a.previous = b.previous and a.step = b.step) is not true"
        return f"a.run = b.run and a.line_id > b.line_id and {first} and {length} and {position} and {bitmap}"

    def _needed_overlap(self, size: str, other_size: str) -> str:
        """The fewest tokens that similar lines of these sizes share."""
        part, whole = self._similarity().as_integer_ratio()
        return f"(({part}L * ({size} + {other_size}) + {part + whole - 1}) div {part + whole})"

    def _last_rank(self) -> Column:
        """The latest start of the first run that a line shares with a similar one.

        Let a run of ``n`` tokens weigh ``1 / n``. A token that the partner lacks then breaks runs that weigh
        at most 1, and a further one of its own at most ``threshold``. So the runs before the first shared one
        weigh at most ``(1 - threshold) * size``. Weights are scaled to whole numbers here.
        """
        scale = math.lcm(*_RUN_LENGTHS)
        weights = [scale // min(length, self._longest_run()) for length in _RUN_LENGTHS]
        part, whole = ((1 - self._similarity()) * scale).as_integer_ratio()
        budgets = [expr(f"size * {part} div {whole}")]
        for key, (weight, next_weight) in zip(_LONGER_RUN_KEYS, pairwise(weights)):
            budgets.append(
                budgets[-1] - _count_keys_below(key) * (weight - next_weight)
            )
        return greatest(
            *[
                call_function("div", budget, lit(weight))
                for budget, weight in zip(budgets, weights)
            ]
        )

    def _longest_run(self) -> int:
        """A run of ``n`` tokens is sure to be shared only at a similarity above ``1 - 1 / n``."""
        slack = 1 - self._similarity()
        return (
            min(max(_RUN_LENGTHS), math.ceil(1 / slack) - 1)
            if slack
            else max(_RUN_LENGTHS)
        )

    def _similarity(self) -> Fraction:
        """The threshold in whole numbers, so that a similarity exactly at it is not lost to rounding."""
        return Fraction(self.threshold).limit_denominator(10**4)


class _Numbering:
    """One number for each line of the corpus, such that earlier lines have smaller ones."""

    def __init__(self, texts: DataFrame, lines: DataFrame):
        self._texts = texts
        self._stride = (lines.agg(F.max("line")).first()[0] or 0) + 1
        documents = materialize(lines.select("doc_id", "row_key").distinct())
        self._documents = _maybe_broadcast(
            materialize(
                with_global_row_number(documents, documents.columns, "number").drop(
                    "doc_id"
                )
            )
        )

    def add_ids(self, lines: DataFrame) -> DataFrame:
        return lines.join(self._documents, "row_key").withColumn(
            "line_id", expr(f"number * {self._stride} + line")
        )

    def contents(self, line_ids: DataFrame) -> DataFrame:
        """A stored table with the ``content`` of these lines."""
        wanted = (
            self._located(line_ids)
            .groupBy("row_key")
            .agg(
                collect_list("line").alias("wanted"),
                expr("min(line_id - line) as first_id"),
            )
        )
        texts = self._texts.select(row_key(), "text").join(
            _maybe_broadcast(materialize(wanted)), "row_key"
        )
        split = texts.withColumn("lines", F.split("text", "\n")).withColumn(
            "line", explode("wanted")
        )
        return materialize(
            split.selectExpr(
                "first_id + line as line_id", "lines[line] as content"
            ).distinct()
        )

    def by_document(self, line_ids: DataFrame) -> DataFrame:
        return (
            self._located(line_ids)
            .groupBy("row_key")
            .agg(sort_array(collect_set("line")).alias("removed"))
        )

    def _located(self, line_ids: DataFrame) -> DataFrame:
        parts = (
            f"line_id div {self._stride} as number",
            f"int(line_id % {self._stride}) as line",
        )
        return (
            line_ids.selectExpr("*", *parts)
            .join(self._documents, "number")
            .drop("number")
        )


def _explode_lines(texts: DataFrame) -> DataFrame:
    return texts.select("doc_id", row_key(), "text").select(
        "doc_id", "row_key", posexplode(F.split("text", "\n")).alias("line", "content")
    )


def _token_set(line: str) -> Column:
    """Most lines have no white space but spaces, and splitting at one character is far faster than by a pattern."""
    has_other_space = array_max(
        array([contains(line, lit(space)) for space in "\t\v\f\r"])
    )
    return array_except(
        F.split(lower(line), when(has_other_space, r"\s").otherwise(" ")), lit([""])
    )


def _hash_lines(texts: DataFrame) -> DataFrame:
    """For each line: the ``size`` of its token set, two hashes of it, and a hash of each token as ``codes``."""
    return (
        _explode_lines(texts)
        .withColumn("tokens", _token_set("content"))
        .withColumn("codes", transform("tokens", lambda token: F.hash(token)))
        .select(
            "doc_id",
            "row_key",
            "line",
            F.size("tokens").cast("long").alias("size"),
            xxhash64("tokens").alias("digest"),
            F.hash("codes").alias("checksum"),
            "codes",
        )
    )


def _length_filter_sql(member: str, other: str) -> str:
    return f"pmod({member} - {other} + {_MAX_BUCKET_DISTANCE}, {_LENGTH_BUCKETS}) <= {2 * _MAX_BUCKET_DISTANCE}"


def _count_keys_below(key: int) -> Column:
    """How many of a line's ``keys`` are smaller. Sorting one in runs in generated code, which ``filter`` does not."""
    bound = lit(key).cast("long")
    return array_position(sort_array(concat("keys", array(bound))), bound) - 1


def _find_exact_duplicates(lines: DataFrame) -> DataFrame:
    """All but the first of the lines with the same tokens in the same order."""
    same = ["digest", "checksum"]
    groups = lines.groupBy(*same).agg(
        F.min("line_id").alias("first_id"), F.max("line_id").alias("last_id")
    )
    repeated = materialize(groups.filter("first_id < last_id").drop("last_id"))
    paired = skew_aware_join(
        lines.select(*same, "line_id"), repeated, same, limit=FINDINGS_BROADCAST_BYTES
    )
    return paired.filter("line_id > first_id").select("line_id")


def _assign_leaders(followers: DataFrame) -> DataFrame:
    """Each line with its leader as ``other_id``. A single shared run is mostly chance, and makes no leader."""
    counted = followers.groupBy("line_id", "first_id").count().filter("count > 1")
    return counted.groupBy("line_id").agg(
        expr("min_by(first_id, (-count, first_id)) as other_id")
    )


def _select_probe_entries(entries: DataFrame, settled: DataFrame) -> DataFrame:
    return _exclude_lines(entries.filter("line_id > first_id"), settled)


def _unresolved_entries(
    shared: DataFrame, settled: DataFrame, lines: DataFrame
) -> DataFrame:
    """All entries of the runs in which a line still looks for a match, with what the filters need of them.

    Most runs have two lines. Their entries name the only one that can be looking, and need not be brought together.
    """
    of_two = shared.filter("members = 2").withColumn("last_probe", col("last_id"))
    of_more = shared.filter("members != 2")
    latest = materialize(
        _select_probe_entries(of_more, settled)
        .groupBy("run")
        .agg(F.max("line_id").alias("last_probe"))
    )
    searched = of_two.join(
        _maybe_broadcast(settled.toDF("last_probe")), "last_probe", "left_anti"
    )
    searched = searched.unionByName(of_more.join(_maybe_broadcast(latest), "run"))
    precedes = expr("line_id < last_probe as precedes_a_probe")
    open_runs = materialize(searched.select(*shared.drop("last_id").columns, precedes))
    involved = materialize(open_runs.select("line_id").distinct())
    outlines = _line_signatures(lines.join(_maybe_broadcast(involved), "line_id"))
    # Lines that also share their previous runs have met there already, so few of their runs pair them.
    in_line = Window.partitionBy("line_id").orderBy("rank")
    before = {
        "step": col("rank") - lag("rank", 1, -1).over(in_line),
        "previous": lag("run").over(in_line),
    }
    return open_runs.join(outlines, "line_id").withColumns(before).filter("step > 0")


def _line_signatures(lines: DataFrame) -> DataFrame:
    """Each line's size and bitmap. Each token that only one of two lines has makes at most one bit differ.

    The lines of a repeated row would flip their bits back, so they get no bitmap and pass that filter.
    """
    flips = "if(count(*) = max(size), bit_xor(if(col & 3 = {}, shiftleft(1L, shiftright(col, 2)), 0L)), null)"
    bitmap = [
        expr(flips.format(part)).alias(name)
        for part, name in enumerate(_BITMAP_COLUMNS)
    ]
    by_line = lines.select("line_id", "size", explode("codes")).groupBy("line_id")
    return by_line.agg(F.max("size").alias("size"), *bitmap)


def _exclude_lines(rows: DataFrame, line_ids: DataFrame) -> DataFrame:
    return rows.join(_maybe_broadcast(line_ids), "line_id", "left_anti")


def _maybe_broadcast(table: DataFrame) -> DataFrame:
    return broadcast_if_small(table, FINDINGS_BROADCAST_BYTES)
