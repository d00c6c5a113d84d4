"""PII pseudonymization with keyed, format-preserving surrogates.

Each entity maps to one surrogate across the corpus, regardless of formatting, and no two entities
share a surrogate. This keeps the text readable and preserves referential integrity.
"""

import hashlib
import hmac
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.llm import entities
from cohortflow.llm.corpus import unpack_row, pack_row
from cohortflow.operators.joins import skew_aware_join
from cohortflow.operators.shaping import with_pushdown_barrier
from cohortflow.session import Scratch, materialize

# After this many collisions, an entity's format is treated as saturated and widened by a character.
ATTEMPTS_PER_FORMAT = 4

# A replacement is sampled from the first alphabet whose pattern matches the lowercased character.
ALPHABETS = (
    (r"\p{Nd}", "0123456789"),
    ("[aeiouà-æè-ïò-öø-ü]", "aeiou"),
    ("[аеёиоуыэюя]", "аеиоу"),
    (r"\p{IsCyrillic}", "бвгдзклмнпрст"),
    ("[αάεέηήιίοόυύωώ]", "αεηιο"),
    (r"\p{IsGreek}", "βγδκλμνπρτ"),
    (r"\p{L}", "bcdfghklmnprstvw"),
)
HEX_LETTERS = "abcdef"


def _hmac(key: bytes, message: Column) -> Column:
    """Compute HMAC-SHA-256 (RFC 2104), keyed with the SHA-256 digest of ``key``."""
    padded_key = hashlib.sha256(key).digest().ljust(64, b"\0")
    inner_key, outer_key = (
        F.lit(bytes(byte ^ pad for byte in padded_key)) for pad in (0x36, 0x5C)
    )
    inner_hash = F.unhex(F.sha2(F.concat(inner_key, message.cast("binary")), 256))
    return F.sha2(F.concat(outer_key, inner_hash), 256)


def _seeded_randint(position: Column, upper_bound: Column | int) -> Column:
    """Derive an integer in ``[0, upper_bound)`` from the row's keyed ``seed`` and ``position``."""
    return F.pmod(F.xxhash64("seed", position), F.lit(upper_bound)).cast("int")


def _randomize_preserving_format(value: Column) -> Column:
    """Randomize each character, preserving its class (digit, vowel, consonant), script and case."""

    def replace_char(char: Column, position: Column) -> Column:
        lowercase = F.lower(char)
        matching_alphabets = (
            F.when(lowercase.rlike(pattern), letters) for pattern, letters in ALPHABETS
        )
        alphabet = F.coalesce(
            F.when(F.col("is_hex") & (lowercase >= "a"), HEX_LETTERS),
            *matching_alphabets,
        )
        replacement = alphabet.substr(
            _seeded_randint(position, F.length(alphabet)) + 1, F.lit(1)
        )
        return F.coalesce(
            F.when(char == lowercase, replacement).otherwise(F.upper(replacement)), char
        )

    return F.array_join(F.transform(F.split(value, ""), replace_char), "")


def _luhn_sum(digits: Column) -> Column:
    def luhn_term(char: Column, position: Column) -> Column:
        weighted = char.cast("int") * (1 + position % 2)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = F.transform(F.split(F.reverse(digits), ""), luhn_term)
    return F.aggregate(terms, F.lit(0), lambda acc, x: acc + x)


def _generate_card_number(original: Column, randomized: Column) -> Column:
    """Generate a card number with the same network digit and Luhn validity as the original."""
    payload = F.concat(
        F.substring(original, 1, 1),
        randomized.substr(F.lit(2), F.length(randomized) - 2),
    )
    check_digit = F.pmod(
        _luhn_sum(original) - _luhn_sum(F.concat(payload, F.lit("0"))), F.lit(10)
    )
    return F.concat(payload, check_digit.cast("string"))


def _generate_ip_address(original: Column, fallback_level: int) -> Column:
    """Generate an IP address with the same octet lengths, falling back to any IPv4, then IPv6."""
    if fallback_level > 1:
        hextets = (F.substring("seed", start, 4) for start in range(1, 24, 4))
        return F.concat_ws(":", F.lit("2001:db8"), *hextets)

    def generate_octet(octet: Column, position: Column) -> Column:
        low, range_size = (
            F.lit(by_length)[F.length(octet) - 1]
            for by_length in ([1, 10, 100], [9, 90, 155])
        )
        return (
            _seeded_randint(position, 256)
            if fallback_level
            else low + _seeded_randint(position, range_size)
        ).cast("string")

    return F.array_join(F.transform(F.split(original, r"\."), generate_octet), ".")


def _build_given_name_map(key: bytes) -> Column:
    """Map each given name to the next one of the same script and gender in a keyed shuffle."""
    pairs = []
    for names in entities.GIVEN_NAMES.values():
        shuffled = sorted(
            names, key=lambda name: hmac.digest(key, name.encode(), "sha256")
        )
        pairs += (
            f"{name}:{next_name}"
            for name, next_name in zip(shuffled, shuffled[1:] + shuffled[:1])
        )
    return F.str_to_map(F.lit(",".join(pairs)))


def _generate_candidates(pending: DataFrame, key: bytes, attempt: int) -> DataFrame:
    """Return ``(kind, value, surrogate)`` with one candidate per entity for this attempt."""
    kind = F.col("kind")
    value = F.col("value")
    fallback_level = attempt // ATTEMPTS_PER_FORMAT
    seed = _hmac(key, F.concat_ws(":", kind, F.lit(str(attempt)), value))
    is_hex = (kind == "secret") & value.rlike(r"^\p{XDigit}+$")
    seeded = with_pushdown_barrier(
        pending.withColumns({"seed": seed, "is_hex": is_hex}), "seed", "is_hex"
    )
    last_alnum = F.regexp_extract(value, r"([\p{L}\p{Nd}])[^\p{L}\p{Nd}]*$", 1)
    randomized = seeded.withColumn(
        "drawn",
        _randomize_preserving_format(
            F.concat(value, F.repeat(last_alnum, fallback_level))
        ),
    )
    surrogate = (
        F.when(kind == "given_name", _build_given_name_map(key)[value])
        .when(kind == "ip", _generate_ip_address(value, fallback_level))
        .when(kind == "card", _generate_card_number(value, F.col("drawn")))
        .otherwise(F.col("drawn"))
    )
    return with_pushdown_barrier(randomized, "drawn").select(
        "kind", "value", surrogate.alias("surrogate")
    )


def assign_surrogates(
    distinct_entities: DataFrame, key: bytes, scratch: Scratch
) -> DataFrame:
    """Return ``(kind, value, surrogate)`` for a materialized table of distinct ``(kind, value)``.

    A candidate is rejected if it is a real value in the corpus or is already assigned. When
    candidates collide, the entity with the smallest value wins and the others retry. Given names
    are permuted within short lists, so they cannot collide, but may map to names that also appear
    in the corpus.
    """
    reserved = distinct_entities.where("kind <> 'given_name'").selectExpr(
        "kind", "value AS surrogate"
    )
    pending, assignments = distinct_entities, []
    for attempt in count():
        candidates, n_candidates = scratch.keep_counted(
            _generate_candidates(pending, key, attempt)
        )
        available = candidates.join(reserved, ["kind", "surrogate"], "left_anti")
        accepted, n_accepted = scratch.keep_counted(
            available.groupBy("kind", "surrogate").agg(F.min("value").alias("value"))
        )
        assignments.append(accepted)
        if n_accepted == n_candidates:
            return reduce(DataFrame.union, assignments)
        pending = candidates.select("kind", "value").join(
            accepted, ["kind", "value"], "left_anti"
        )
        reserved = reserved.union(accepted.select("kind", "surrogate"))


def _interleave(segments: Column, replacements: Column) -> Column:
    parts = F.zip_with(
        segments,
        replacements,
        lambda segment, replacement: F.concat_ws("", segment, replacement),
    )
    return F.array_join(parts, "")


def _format_surrogate() -> Column:
    """Format a surrogate with its mention's separators, capitalization, prefix and suffix."""
    kind = F.col("kind")
    body = F.col("body")
    surrogate = F.col("surrogate")
    with_separators = _interleave(F.split(body, "[0-9]"), F.split(surrogate, ""))
    formatted = (
        F.when(kind.isin(*entities.NUMERIC_KINDS), with_separators)
        .when((kind == "email") & (body == F.upper(body)), F.upper(surrogate))
        .otherwise(surrogate)
    )
    return F.concat("prefix", formatted, "suffix")


def _extract_mentions(texts: DataFrame) -> DataFrame:
    """Return one row per PII mention in each distinct text, with ``names`` on the first only."""
    text = F.col("text")
    with_names = with_pushdown_barrier(
        texts.withColumn("names", entities.extract_person_names(text)), "names"
    )
    matches = F.regexp_extract_all(
        text, entities.build_mention_pattern(F.col("names")), 0
    )
    mentions = (
        with_pushdown_barrier(with_names.withColumn("found", matches), "found")
        .where(F.size("found") > 0)
        .select("text_key", "names", "found")
        .distinct()
        .select("text_key", "names", F.posexplode("found").alias("place", "mention"))
        .withColumn("names", F.when(F.col("place") == 0, F.col("names")))
        .withColumn("parts", entities.parse_mention(F.col("mention")))
    )
    parsed = with_pushdown_barrier(mentions, "parts").select(
        "text_key", "names", "place", "parts.*"
    )
    return parsed.withColumn(
        "value", entities.normalize_entity(F.col("kind"), F.col("body"))
    )


def pseudonymize(documents: DataFrame, key: bytes | None = None) -> DataFrame:
    """Replace the PII in ``text`` with surrogates and add the replacement count as ``n_replaced``.

    Detects email and IPv4 addresses, phone, card and social security numbers, secrets, and person
    names introduced by a title or a known given name. Later mentions of such a name in the same
    text are also replaced.

    The same ``key`` produces the same surrogates across runs, except for collisions. Anyone with
    the key can test guesses of the original values, and it can be read from query plans. If
    omitted, the key is a digest of all detected entities, which can only be computed from the
    original corpus.

    All rows and other columns are preserved, except that an existing ``n_replaced`` is overwritten.
    Ids are not used, so null ids and duplicate rows get no special handling. Null texts, empty
    texts and texts without PII are unchanged, and long texts are scanned in full. Empty input
    returns an empty result.
    """
    text_key = F.unhex(F.sha2("text", 256)).alias("text_key")
    keyed_rows = documents.select(pack_row(documents), "text", text_key)
    with Scratch() as scratch:
        mentions = scratch.keep(_extract_mentions(keyed_rows.drop("row")))
        digest_exprs = {
            f"lane{n}": F.bit_xor(F.xxhash64(F.lit(n), "kind", "value"))
            for n in range(4)
        }
        distinct_entities, digests = scratch.keep_measured(
            mentions.select("kind", "value").distinct(), **digest_exprs
        )
        key = repr(sorted(digests.items())).encode() if key is None else key
        surrogates = assign_surrogates(distinct_entities, key, scratch)
        sorted_replacements = F.sort_array(
            F.collect_list(F.struct("place", _format_surrogate().alias("written")))
        )
        replacements_by_text = materialize(
            skew_aware_join(mentions, surrogates, ["kind", "value"])
            .groupBy("text_key")
            .agg(
                F.max("names").alias("names"),
                sorted_replacements["written"].alias("replacements"),
            )
        )
    replacements = F.col("replacements")
    pseudonymized_text = _interleave(
        F.split("text", entities.build_mention_pattern(F.col("names"))), replacements
    )
    return unpack_row(
        skew_aware_join(keyed_rows, replacements_by_text, ["text_key"], "left"),
        text=F.when(replacements.isNull(), F.col("text")).otherwise(pseudonymized_text),
        n_replaced=F.coalesce(F.array_size(replacements), F.lit(0)).cast("long"),
    )
