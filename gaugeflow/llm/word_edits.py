"""Column expressions for the edit distance between arrays of words or word hashes, and cheap bounds on it."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from gaugeflow.functions.arrays import bind, array_drop_first

# Min and max lookahead of the greedy alignment, in words. The window grows with each consecutive unmatched word.
_SHORTEST_REACH, _LONGEST_REACH = 2, 16

# Up to this many words, running `levenshtein` is faster than computing the bounds that could skip it.
_QUICKLY_ALIGNED_WORDS = 512

_PIECE_WORDS = 48
_ANCHOR_WORDS = 4

# Arrays of up to this many words are encoded as Latin-1, which is fast. Longer ones use code points above the BMP.
_LATIN_1_WORDS = 255
_BEYOND_BASIC_PLANE = 0x10000


def edit_distance(one: Column, other: Column, limit: Column | None = None) -> Column:
    """Return the minimum number of word substitutions, insertions and deletions, or -1 if it exceeds `limit`.

    Each word is encoded as one character, its first position in `one`, so `levenshtein` counts word edits exactly.
    """

    def encode(words: Column) -> Column:
        def to_code_point(word: Column) -> Column:
            return F.lpad(
                F.hex(F.array_position(one, word) % (1 << 20) + _BEYOND_BASIC_PLANE),
                8,
                "0",
            )

        latin1_encoded = F.array_join(
            F.transform(words, lambda word: F.char(F.array_position(one, word))), ""
        )
        unicode_encoded = F.decode(
            F.unhex(F.array_join(F.transform(words, to_code_point), "")), "UTF-32"
        )
        return F.when(F.size(one) <= _LATIN_1_WORDS, latin1_encoded).otherwise(
            unicode_encoded
        )

    return F.call_function(
        "levenshtein", encode(one), encode(other), *([] if limit is None else [limit])
    )


def _positional_distance(one: Column, other: Column) -> Column:
    """Count the positions at which the arrays differ. This upper bound is nearly exact for substitution-only edits."""
    return F.size(
        F.array_remove(
            F.zip_with(one, other, lambda left, right: left.eqNullSafe(right)), True
        )
    )


def _unigram_lower_bound(one: Column, other: Column) -> Column:
    """Return a lower bound: the distinct words found only in `one`, plus the length by which `other` exceeds it."""
    return F.size(F.array_except(one, other)) + F.greatest(
        F.size(other) - F.size(one), F.lit(0)
    )


def _greedy_distance(one: Column, other: Column) -> Column:
    """Return an upper bound by greedily aligning each word with its nearest match in a short lookahead window.

    The bound is nearly exact for scattered edits. The accumulator holds the number of words consumed from `other`,
    the edits so far and the number of words since the last match.
    """

    def align_word(acc: Column, word: Column) -> Column:
        n_consumed = acc[0]
        n_edits = acc[1]
        n_unmatched = acc[2]

        def advance(match_pos: Column) -> Column:
            matched_state = F.array(
                n_consumed + match_pos,
                n_edits + F.greatest(n_unmatched, match_pos - 1),
                F.lit(0),
            )
            return F.when(match_pos > 0, matched_state).otherwise(
                F.array(n_consumed, n_edits, n_unmatched + 1)
            )

        lookahead = F.slice(
            other,
            n_consumed + 1,
            F.least(n_unmatched + _SHORTEST_REACH, F.lit(_LONGEST_REACH)),
        )
        next_state = bind(F.array_position(lookahead, word).cast("int"), advance)
        return F.when(
            F.get(other, n_consumed) == word,
            F.array(n_consumed + 1, n_edits + n_unmatched, F.lit(0)),
        ).otherwise(next_state)

    def finish(acc: Column) -> Column:
        return acc[1] + F.greatest(acc[2], F.size(other) - acc[0])

    return F.aggregate(one, F.array_repeat(F.lit(0), 3), align_word, finish)


def _count_missing_bigrams(one: Column, other: Column) -> Column:
    """Count the distinct bigrams found only in `one`. An edit breaks at most two, which gives a lower bound."""

    def hash_bigrams(words: Column) -> Column:
        return F.transform(
            array_drop_first(words, 1),
            lambda word, index: F.xxhash64(F.get(words, index), word),
        )

    return F.size(F.array_except(hash_bigrams(one), hash_bigrams(other)))


def _piecewise_distance(one: Column, other: Column) -> Column:
    """Sum the distances of segments split at shared n-grams. This upper bound is nearly exact for near-duplicates."""

    def hash_ngrams(words: Column) -> Column:
        return F.transform(
            words, lambda _, index: F.xxhash64(F.slice(words, index + 1, _ANCHOR_WORDS))
        )

    def find_anchors(other_ngrams: Column) -> Column:
        def match_anchor(position: Column) -> Column:
            ngram = F.xxhash64(F.slice(one, position, _ANCHOR_WORDS))
            # An n-gram may occur many times, so try the same position first.
            match_pos = F.when(F.get(other_ngrams, position - 1) == ngram, position)
            match_pos = match_pos.otherwise(
                F.array_position(other_ngrams, ngram).cast("int")
            )
            return F.struct(position.alias("one"), match_pos.alias("other"))

        positions = F.sequence(F.lit(1), F.size(one), F.lit(_PIECE_WORDS))
        return F.filter(
            F.transform(positions, match_anchor), lambda anchor: anchor["other"] > 0
        )

    def split_at(words: Column, positions: Column) -> Column:
        starts = F.sort_array(F.array_append(positions, 1))
        stops = F.sort_array(F.array_append(positions, F.size(words) + 1))
        return F.zip_with(
            starts, stops, lambda start, stop: F.slice(words, start, stop - start)
        )

    def sum_segment_distances(anchors: Column) -> Column:
        left_segments = split_at(one, anchors["one"])
        right_segments = split_at(other, anchors["other"])
        distances = F.zip_with(
            left_segments,
            right_segments,
            lambda left, right: edit_distance(left, right),
        )
        return F.aggregate(distances, F.lit(0), lambda acc, x: acc + x)

    return bind(bind(hash_ngrams(other), find_anchors), sum_segment_distances)


def _hashed_distance(one: Column, other: Column, limit: Column) -> Column:
    """Return a nearly exact lower bound, or -1 above `limit`. Encoding words as one hash byte avoids array lookups."""

    def encode(words: Column) -> Column:
        return F.array_join(
            F.transform(words, lambda word: F.char(F.xxhash64(word).bitwiseAND(0xFF))),
            "",
        )

    return F.call_function("levenshtein", encode(one), encode(other), limit)


def is_within_edit_distance(one: Column, other: Column, limit: Column) -> Column:
    """Check exactly whether the edit distance is at most `limit`. Bounds let most pairs skip the quadratic work."""
    is_long = F.size(one) > _QUICKLY_ALIGNED_WORDS
    return (
        F.when(_positional_distance(one, other) <= limit, True)
        .when(_unigram_lower_bound(one, other) > limit, False)
        .when(_greedy_distance(one, other) <= limit, True)
        .when(is_long & (_count_missing_bigrams(one, other) > 2 * limit), False)
        .when(is_long & (_piecewise_distance(one, other) <= limit), True)
        .when(_hashed_distance(one, other, limit) < 0, False)
        .otherwise(edit_distance(one, other, limit) >= 0)
    )
