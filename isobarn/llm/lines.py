"""Near-duplicate line removal across a corpus, using an exact set-similarity join in Spark SQL.

The join is PPJoin (Xiao, Wang, Lin and Yu, 2008): if every set is sorted by ascending token frequency, two similar sets
share a token within a short prefix of each. Most lines have a prefix made up entirely of tokens unique to that line, so
candidates are pruned in three exact stages:

1. A prefilter over all lines rules out most of them, using about one in seven word n-grams.
2. Full token counts over the remaining candidates rule out most of the rest.
3. Only the surviving lines have their tokens sorted by frequency, and are joined on their prefixes and verified.
"""

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    isnull,
    struct,
    when,
    xxhash64,
)

from isobarn.functions import exprs
from isobarn.llm.documents import (
    WORD_PATTERN,
    deduplicate_by_id,
    normalize_whitespace,
    split_words,
)
from isobarn.llm.scratch import ScratchDir
from isobarn.session import checkpoint

# Spark applies rank limits of up to 1,000 before the shuffle, so no task receives the whole of a long posting list.
_DEPTHS = (0, 2, 8, 32, 128, 512)
# Number of most frequent tokens to look up by broadcast join. Any other token then accounts for at most 1/N of rows.
_FREQUENT_TOKENS = 10_000
_MAX_LINES = 1 << 31
# Number of leading words whose lengths determine whether the prefilter samples an n-gram.
_DIP_WORDS = 4
# Exceeds the floating-point error of a sum of doubles, so rounding never causes a line to be pruned.
_ROUNDING_TOLERANCE = 1e-6


def dedup_lines(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Remove every line whose tokens have a Jaccard similarity of `threshold` or more with those of an earlier line.

    Lines are split on line feeds and ordered by doc_id and position; an earlier line counts even if it is also removed.
    A line's tokens are its distinct, case-sensitive shingles of `shingle_words` words; a shorter line is one token.
    With `shingle_words=1`, lines are compared as sets of words, which finds more matches but generates far more
    candidate pairs. Lines without words are kept.

    Returns one row per document: doc_id, `text` (the remaining lines), n_lines and `removed_lines` (0-based positions).
    A null text stays null and has no lines. For null and duplicate ids, see `deduplicate_by_id`.
    """
    docs = deduplicate_by_id(docs.select("doc_id", "text"))
    return _remove_lines(docs, _Join(shingle_words, threshold)).drop("original")


def drop_duplicate_lines(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Deduplicate lines as in `dedup_lines`, keeping all columns and dropping documents that lose all their words."""
    cleaned = _remove_lines(deduplicate_by_id(docs), _Join(shingle_words, threshold))
    # Exploding a single-element array stops the optimizer from recomputing each text for the filter.
    row = explode(array(col("original").withField("text", col("text")))).alias("row")
    keep_condition = f"size(removed_lines) = 0 OR row.text RLIKE r'{WORD_PATTERN}'"
    return cleaned.select("removed_lines", row).filter(keep_condition).select("row.*")


def _remove_lines(docs: DataFrame, similarity_join: "_Join") -> DataFrame:
    with ScratchDir(docs.sparkSession) as scratch:
        duplicates = checkpoint(
            scratch.keep(
                _collect_line_numbers(
                    similarity_join.repeated_lines(
                        docs.select("doc_id", "text"), scratch
                    )
                )
            )
        )
    joined = docs.select("doc_id", struct("*").alias("original")).join(
        duplicates.hint("shuffle_hash"), "doc_id", "left"
    )
    with_lines = joined.selectExpr("*", "original.text").selectExpr(
        "*", f"{_split_lines('text')} AS lines"
    )
    remaining_lines = "transform(array_except(sequence(0, size(lines) - 1), line_numbers), line_no -> lines[line_no])"
    return with_lines.selectExpr(
        "doc_id",
        rf"if(line_numbers IS NULL, text, concat_ws('\n', {remaining_lines})) AS text",
        "if(text IS NULL, 0, size(lines)) AS n_lines",
        "coalesce(line_numbers, array()) AS removed_lines",
        "original",
    )


def _split_lines(text_expr: str) -> str:
    return rf"split({text_expr}, '\n')"


def _collect_line_numbers(lines: DataFrame) -> DataFrame:
    positions = lines.select("place.*").repartition("doc_id")
    return positions.groupBy("doc_id").agg(
        *exprs("sort_array(collect_list(line_no)) AS line_numbers")
    )


def _find_first_occurrences(positions: DataFrame) -> DataFrame:
    """Return the hash (`owner`) and first position (`place`) of each distinct line."""
    # Encoding the position as one number allows hash aggregation; min over a struct would require a sort.
    offset = f"CAST(doc_id AS DECIMAL(19)) * {_MAX_LINES}BD"
    min_aggs = exprs("min(doc_id) AS doc_id", f"min({offset} + line_no) AS number")
    first_occurrences = (
        positions.select("owner", "digest", "place.*")
        .groupBy("owner", "digest")
        .agg(*min_aggs)
    )
    return first_occurrences.selectExpr(
        "owner", f"struct(doc_id, int(number - {offset}) AS line_no) AS place"
    )


def _fetch_lines(docs: DataFrame, line_numbers: DataFrame) -> DataFrame:
    """Return `line_id`, `place` and the whitespace-normalized `line` for each requested line.

    `line_id` is only stable once the result is materialized. A single number is cheaper than a `place` struct to carry
    with every token, and lets Spark group using a radix sort.
    """
    # Exploding a single-element array stops the optimizer from splitting the text again for each line.
    lines_expr = f"explode(array({_split_lines('text')})) AS lines"
    with_lines = docs.join(line_numbers.hint("shuffle_hash"), "doc_id").selectExpr(
        "doc_id", "line_numbers", lines_expr
    )
    exploded = with_lines.selectExpr(
        "doc_id", "lines", "explode(line_numbers) AS line_no"
    )
    position_expr = "struct(doc_id, line_no) AS place"
    line_expr = f"{normalize_whitespace('lines[line_no]')} AS line"
    return exploded.selectExpr(
        "monotonically_increasing_id() AS line_id", position_expr, line_expr
    )


def _shingle_hash(length: int) -> str:
    """Build SQL that hashes up to `length` elements of `words`, beginning at `start`."""
    return f"xxhash64({', '.join(f'get(words, start + {offset})' for offset in range(length))})"


def _join_token_counts(df: DataFrame, token_counts: DataFrame) -> DataFrame:
    """Join `df` to `token_counts` on token, keeping only rows whose token has a `count` above one.

    To avoid skew, rows with the most frequent tokens are resolved by a broadcast join and salted before the shuffle.
    """
    token_stats = struct(*token_counts.drop("token").columns).alias("facts")
    token_counts = token_counts.filter("count > 1").select("token", token_stats)
    frequent_tokens = token_counts.orderBy(desc("facts.count"), "token").limit(
        _FREQUENT_TOKENS
    )
    enriched = df.join(
        broadcast(frequent_tokens.selectExpr("token", "facts AS known")),
        "token",
        "left",
    )
    salted = enriched.withColumn(
        "key", when(isnull("known"), col("token")).otherwise(xxhash64(*df.columns))
    )
    joined = salted.join(
        token_counts.selectExpr("token AS key", "facts").hint("shuffle_hash"),
        "key",
        "left",
    )
    matched = joined.withColumn("facts", coalesce("known", "facts")).filter(
        "facts IS NOT NULL"
    )
    return matched.select(*df.columns, "facts.*")


class _Join:
    """The stages of the similarity join. Lines are identified and ordered by `place`, a (doc_id, line_no) struct."""

    def __init__(self, shingle_words: int, threshold: float):
        if shingle_words < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "tokens need at least one word, and the threshold must be above 0 and at most 1"
            )
        self._width = shingle_words
        self._above, self._below = (
            Fraction(threshold).limit_denominator(10_000).as_integer_ratio()
        )

    def repeated_lines(self, docs: DataFrame, scratch: ScratchDir) -> DataFrame:
        """Return the position of every line that is an exact or near duplicate of an earlier one."""
        lines = docs.selectExpr(
            "doc_id",
            f"posexplode({_split_lines(normalize_whitespace('text'))}) AS (line_no, line)",
        )
        lines = lines.filter("trim(line) != ''").selectExpr(
            "*", "xxhash64(line) AS owner"
        )
        digest_expr = "xxhash64(owner, line) AS digest"
        positions = scratch.keep(
            lines.selectExpr("struct(doc_id, line_no) AS place", "owner", digest_expr)
        )
        first_occurrences = scratch.keep(_find_first_occurrences(positions))
        candidates = scratch.keep(
            _fetch_lines(
                docs,
                scratch.keep(
                    _collect_line_numbers(self._screened(first_occurrences, lines))
                ),
            )
        )

        duplicates = positions.select("place").join(
            first_occurrences.hint("shuffle_hash"), "place", "left_anti"
        )
        for matched in self._near_copies(candidates, scratch):
            duplicates = duplicates.union(matched)
        return duplicates

    def _near_copies(
        self, candidates: DataFrame, scratch: ScratchDir
    ) -> Iterator[DataFrame]:
        """Yield the positions of candidates that match an earlier candidate, one DataFrame per round.

        One match is enough, and in a large cluster most lines find it near the start of their tokens' posting lists.
        Lines therefore probe the lists to increasing depths and stop at a match. Once few remain, they are joined
        against the full index.
        """
        token_counts = scratch.keep(self._tally(candidates))
        filtered = scratch.keep(self._with_shared_prefix(candidates, token_counts))
        token_sets = scratch.keep(self._by_rarity(filtered, token_counts))
        prefixes = scratch.keep(self._prefixes(token_sets))
        posting_stats = scratch.keep(
            prefixes.groupBy("token").agg(
                *exprs("count(*) AS count", "min(place) AS head")
            )
        )
        index = scratch.keep(_join_token_counts(prefixes, posting_stats))

        ranked = index.selectExpr(
            "*", "row_number() OVER (PARTITION BY token ORDER BY place) AS depth"
        )
        probes = index.filter("place > head")
        num_postings = index.count()
        for prev_depth, depth in pairwise(_DEPTHS):
            if (
                probes.selectExpr("coalesce(sum(count), 0)").first()[0]
                <= 4 * num_postings
            ):
                break
            index_slice = ranked.filter(f"depth > {prev_depth} AND depth <= {depth}")
            matched = scratch.keep(self._matches(probes, index_slice, token_sets))
            probes = scratch.keep(probes.join(matched, "place", "left_anti"))
            yield matched
        yield self._matches(probes, index, token_sets)

    def _screened(self, first_occurrences: DataFrame, lines: DataFrame) -> DataFrame:
        """Prune first occurrences whose prefix tokens are provably unique to the line, ignoring exact duplicates.

        An n-gram one word shorter than a shingle lies in two shingles, or in one at either end of a line. If the n-gram
        is unique to a line, so are those shingles. Every line emits the n-grams that start with a dip in word length:
        the second word is shorter than the first, and lengths do not decrease over the next two. Dips are never
        adjacent, so no shingle is counted twice. The prefilter is skipped if the n-grams are too short to hold a dip.
        """
        if self._width <= _DIP_WORDS:
            return first_occurrences
        ngrams = self._split(lines, "owner").selectExpr(
            "*", "explode(sequence(0, size)) AS start"
        )
        len1, len2, len3, len4 = (
            f"octet_length(get(words, start + {offset}))"
            for offset in range(_DIP_WORDS)
        )
        sampled = ngrams.filter(
            f"{len1} > {len2} AND {len2} <= {len3} AND {len3} <= {len4}"
        )
        shingle_count = f"CASE WHEN size(words) < {self._width} THEN 0 WHEN start IN (0, size) THEN 1 ELSE 2 END"
        hashed = sampled.selectExpr(
            "owner",
            f"{_shingle_hash(self._width - 1)} AS run",
            f"{shingle_count} / size AS share",
        )
        ngram_aggs = exprs(
            "min(owner) AS owner", "max(owner) AS last", "max(share) AS share"
        )
        unique_ngrams = (
            hashed.groupBy("run")
            .agg(*ngram_aggs)
            .filter("owner = last")
            .selectExpr("owner", "share", "0 AS lines")
        )
        # A hash collision would sum the shares of different lines, so count lines per hash and keep any that collide.
        totals = unique_ngrams.union(
            first_occurrences.selectExpr("owner", "0D", "1")
        ).groupBy("owner")
        totals = totals.agg(*exprs("sum(share) AS share", "sum(lines) AS lines"))
        prunable = totals.filter(
            f"lines = 1 AND share > {1 - self._above / self._below + _ROUNDING_TOLERANCE}D"
        )
        return first_occurrences.join(
            prunable.hint("shuffle_hash"), "owner", "left_anti"
        )

    def _split(self, lines: DataFrame, *keep_cols: str) -> DataFrame:
        """Return `keep_cols`, each line's `words`, and its shingle count (including duplicates) as `size`."""
        with_words = lines.selectExpr(
            *keep_cols, f"explode(array({split_words('line')})) AS words"
        )
        return with_words.selectExpr(
            "*", f"greatest(size(words) - {self._width - 1}, 1) AS size"
        )

    def _tokens(self, lines: DataFrame) -> DataFrame:
        """Return line_id and a hashed `token` for each shingle, including duplicates.

        Like every per-word step, this avoids higher-order functions, which Spark evaluates without codegen.
        """
        shingle_starts = self._split(lines, "line_id").selectExpr(
            "*", "explode(sequence(0, size - 1)) AS start"
        )
        return shingle_starts.selectExpr(
            "line_id", f"{_shingle_hash(self._width)} AS token"
        )

    def _tally(self, candidates: DataFrame) -> DataFrame:
        """Count the occurrences of each token. If a token occurs once, return its line_id instead of the token."""
        token_counts = (
            self._tokens(candidates)
            .groupBy("token")
            .agg(*exprs("count(*) AS count", "min(line_id) AS holder"))
        )
        token_expr = "if(count > 1, token, NULL) AS token"
        line_id_expr = "if(count = 1, holder, NULL) AS line_id"
        return token_counts.selectExpr(token_expr, "count", line_id_expr)

    def _with_shared_prefix(
        self, candidates: DataFrame, token_counts: DataFrame
    ) -> DataFrame:
        """Return candidates with too few unique tokens to fill a prefix, with their `size` and single-spaced text."""
        unique_counts = (
            token_counts.filter("count = 1")
            .groupBy("line_id")
            .agg(*exprs("count(*) AS own"))
        )
        with_words = self._split(
            candidates.join(unique_counts.hint("shuffle_hash"), "line_id", "left"),
            "line_id",
            "place",
            "own",
        )
        filtered = with_words.filter(f"coalesce(own, 0) < {self._prefix_size()}")
        return filtered.selectExpr(
            "line_id", "place", "size", "array_join(words, ' ') AS line"
        )

    def _by_rarity(self, lines: DataFrame, token_counts: DataFrame) -> DataFrame:
        """Return place, line, the token set's `size`, and its `shared` tokens in ascending order of frequency.

        Tokens that occur once sort first and cannot match, so they are counted but not stored. Any token repeated
        within a line is among the shared tokens, so those are enough to correct `size` to a distinct count.
        """
        # Pack the log-scaled count into the token's high bits so that a numeric sort orders tokens by frequency.
        sort_key = "shiftleft(bigint(3 * log2(count)), 56) | shiftrightunsigned(token, 8) AS token"
        shared_tokens = _join_token_counts(
            self._tokens(lines), token_counts.select("token", "count")
        ).selectExpr("line_id", sort_key)
        token_aggs = exprs(
            "array_distinct(sort_array(collect_list(token))) AS shared",
            "int(count(*)) AS occurrences",
        )
        token_sets = (
            shared_tokens.repartition("line_id").groupBy("line_id").agg(*token_aggs)
        )
        size_expr = "size - occurrences + size(shared) AS size"
        return token_sets.join(lines.hint("shuffle_hash"), "line_id").selectExpr(
            "place", "line", size_expr, "shared"
        )

    def _prefixes(self, token_sets: DataFrame) -> DataFrame:
        """Return one row per shared prefix token: token, place, size, `remaining` token count and `previous` token."""
        prefix_expr = f"posexplode(slice(shared, 1, greatest({self._prefix_size()} - size + size(shared), 0)))"
        postings = token_sets.selectExpr(
            "place", "size", "shared", f"{prefix_expr} AS (step, token)"
        )
        previous_expr = "get(shared, step - 1) AS previous"
        return postings.selectExpr(
            "token", "place", "size", "size(shared) - step AS remaining", previous_expr
        )

    def _matches(
        self, probes: DataFrame, index: DataFrame, lines: DataFrame
    ) -> DataFrame:
        """Return the positions of probe lines similar to an earlier indexed line, verified on the unhashed text."""
        aliases = (
            f"{name} AS other_{name}" for name in ("size", "remaining", "previous")
        )
        index = index.selectExpr("token", "place AS other", *aliases)
        length_filter = f"least(size, other_size) * {self._below}L >= greatest(size, other_size) * {self._above}L"
        # A pair only needs to join on its first shared token, where the smaller remaining count bounds the overlap.
        can_reach_threshold = self._similar("least(remaining, other_remaining)")
        positional_filter = (
            f"(previous = other_previous) IS NOT TRUE AND {can_reach_threshold}"
        )
        joined = probes.join(index, "token").filter(
            f"other < place AND {length_filter} AND {positional_filter}"
        )
        pairs = joined.select("place", "other", "size", "other_size").distinct()

        lines = lines.select("place", "line", "shared")
        enriched = pairs.join(
            lines.toDF("other", "other_line", "other_shared").hint("shuffle_hash"),
            "other",
        )
        enriched = enriched.join(lines.hint("shuffle_hash"), "place")
        text_shingles = f"{self._shingles('line')}, {self._shingles('other_line')}"
        hash_filter, text_filter = (
            self._similar(f"size(array_intersect({arrays}))")
            for arrays in ("shared, other_shared", text_shingles)
        )
        return (
            enriched.filter(f"{hash_filter} AND {text_filter}")
            .select("place")
            .distinct()
        )

    def _shingles(self, line_expr: str) -> str:
        """Build SQL that extracts the text shingles of a line whose words are separated by single spaces."""
        pattern = " ".join(["[^ ]++"] * self._width)
        shingles_expr = (
            f"regexp_extract_all({line_expr}, '(?<![^ ])(?=({pattern}))[^ ]++', 1)"
        )
        return f"if(substring_index({line_expr}, ' ', {self._width}) = {line_expr}, array({line_expr}), {shingles_expr})"

    def _prefix_size(self) -> str:
        """Build SQL for the prefix length: one more than the number of tokens, of `size`, a similar line can lack."""
        return f"CAST(size * {self._below - self._above}L DIV {self._below} + 1 AS INT)"

    def _similar(self, overlap: str) -> str:
        return f"{overlap} * {self._above + self._below}L >= (size + other_size) * {self._above}L"
