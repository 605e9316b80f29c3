"""Pseudonymize personal data (PII) with keyed surrogates, using only native Spark expressions.

Mentions are extracted by regex and deduplicated into entities. A keyed hash generates a surrogate
with the same type, script and format as each entity, retrying on collision with a real value or
with another entity's surrogate. Each mention is then replaced by its surrogate, formatted to
match. The mapping is one-to-one across the corpus: mentions of the same entity share a surrogate,
and different entities get different surrogates.
"""

import hashlib
import hmac
from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import chain, count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siptally.llm.pii_kinds import (
    ALPHABETS,
    ASSIGNED_SECRET,
    FORMATTED_KINDS,
    GIVEN_NAMES,
    NAME_PARTICLE,
    CONTEXTUAL_SECRETS,
    SURNAME,
    WORD_END,
    WORD_START,
    full_name_pattern,
)
from siptally.llm.tables import (
    KEY,
    join_as_struct,
    key_columns,
    store,
    store_with_metrics,
)
from siptally.operators.joins import broadcast_if_small, hot_keys, salted_join

# After this many attempts a format is considered exhausted and a digit is appended to the surrogate.
DRAWS_PER_SHAPE = 63

_KINDS = (*FORMATTED_KINDS, SURNAME)
_ENTITY_KEYS = ["kind", "value"]
_SEPARATOR = r"[^\p{L}\p{N}]"

NameGroups = Mapping[tuple[str, str], Sequence[str]]


def replace_personal_data(
    docs: DataFrame, key: str, given_names: NameGroups = GIVEN_NAMES
) -> DataFrame:
    """Replace PII in ``text`` with surrogates, and add ``n_entities`` and sorted ``entity_kinds``.

    Covers email, IP and MAC addresses, phone, card, bank account and social security numbers,
    secrets, and personal names. A name is detected after a title or a listed given name, and is
    then also replaced wherever it appears on its own in that text. Given names are permuted within
    their ``given_names`` group, so they are the only real values that can reappear in the output,
    assigned to someone else. Initials and particles such as *van* are preserved.

    Anyone with ``key`` can test guesses of the real values, and it can be derived from the query
    plan, so keep both secret. Null text and text without PII are returned unchanged.
    ``doc_id`` does not affect the result and may be null or duplicated. Empty input produces empty
    output, and other columns pass through unless they share a name with an output column.
    """
    name_mapping = _build_name_mapping(key, given_names)
    with_names = docs.select(
        *key_columns(),
        "text",
        _extract_name_alternatives("text", name_mapping).alias("names"),
    )
    matches = F.regexp_extract_all("text", _mention_pattern(F.col("names")), 0)
    exploded = with_names.select(
        *KEY, "names", F.posexplode(matches).alias("position", "mention")
    )
    mentions = exploded.withColumn(
        "kind", _classify_mention(F.col("mention"), name_mapping)
    ).withColumns(
        {"value": _canonical_value(), "names": F.expr("if(position = 0, names, NULL)")}
    )
    mentions, (skewed_keys,) = store_with_metrics(
        mentions, "mentions", hot_keys(*_ENTITY_KEYS)
    )

    surrogates = assign_surrogates(
        mentions.select(*_ENTITY_KEYS).distinct(), key, name_mapping
    )
    replaced = salted_join(mentions, surrogates, _ENTITY_KEYS, skewed_keys).withColumn(
        "written", _format_surrogate()
    )
    edits = replaced.groupBy(*KEY).agg(
        F.expr("sort_array(collect_set(struct(position, written))).written AS written"),
        F.expr("sort_array(collect_set(kind)) AS kinds"),
        F.expr("max(names) AS names"),
    )
    joined, struct_name = join_as_struct(
        docs, broadcast_if_small(store(edits, "edits"))
    )
    edit = F.col(struct_name)
    segments = F.split(F.col("text"), _mention_pattern(edit["names"]))
    interleaved = F.zip_with(
        segments,
        edit["written"],
        lambda segment, surrogate: F.concat_ws("", segment, surrogate),
    )
    output_columns = {
        "text": F.when(edit.isNull(), F.col("text")).otherwise(
            F.array_join(interleaved, "")
        ),
        "n_entities": F.coalesce(F.array_size(edit["written"]), F.lit(0)).cast(
            "bigint"
        ),
        "entity_kinds": F.coalesce(edit["kinds"], F.array()),
    }
    return joined.withColumns(output_columns).drop(struct_name)


def assign_surrogates(
    entities: DataFrame, key: str, name_mapping: Mapping[str, str]
) -> DataFrame:
    """Assign a unique ``surrogate`` to each distinct ``kind`` and ``value``.

    Given names are looked up in ``name_mapping``. Every other entity takes its first candidate
    that is neither a real value nor already assigned. If several pick the same candidate, the
    smallest ``value`` keeps it and the others retry with twice as many new candidates.
    """
    entities = store(entities, "entities")
    name_lookup = F.create_map(*map(F.lit, chain.from_iterable(name_mapping.items())))
    assigned = [
        entities.filter("kind = 'given_name'").withColumn(
            "surrogate", name_lookup[F.col("value")]
        )
    ]
    real_values = entities.withColumn("surrogate", F.col("value"))
    pending = entities.filter("kind != 'given_name'")
    for iteration in count():
        draw_numbers = F.expr(
            f"explode(sequence({2**iteration - 1}, {2 ** (iteration + 1) - 2})) AS draw"
        )
        candidates = _generate_surrogates(
            pending.select(*_ENTITY_KEYS, draw_numbers), key
        )
        taken = reduce(DataFrame.union, assigned, real_values).selectExpr(
            "kind", "surrogate", "true taken"
        )
        first_available = (
            candidates.join(taken, ["kind", "surrogate"], "left")
            .groupBy(*_ENTITY_KEYS)
            .agg(F.expr("min_by(surrogate, if(taken, NULL, draw)) AS surrogate"))
        )
        rank = "row_number() OVER (PARTITION BY kind, coalesce(surrogate, value) ORDER BY value)"
        assignments, (n_unassigned,) = store_with_metrics(
            first_available.withColumn(
                "surrogate", F.expr(f"if({rank} = 1, surrogate, NULL)")
            ),
            "surrogates",
            F.expr("count_if(surrogate IS NULL)"),
        )
        assigned.append(assignments.filter("surrogate IS NOT NULL"))
        if not n_unassigned:
            return reduce(DataFrame.union, assigned)
        pending = assignments.filter("surrogate IS NULL")


def _build_name_mapping(key: str, given_names: NameGroups) -> dict[str, str]:
    """Build a keyed cyclic permutation of each group, so no names collide or map to themselves."""
    name_mapping = {}
    for group, names in given_names.items():
        shuffled = sorted(
            set(names) - name_mapping.keys(),
            key=lambda n: hmac.digest(key.encode(), n.encode(), "sha256"),
        )
        if len(shuffled) < 2 or not all(name.isalpha() for name in shuffled):
            raise ValueError(
                f"{group} needs two or more names of its own, made of letters"
            )
        name_mapping.update(zip(shuffled, shuffled[1:] + shuffled[:1]))
    return name_mapping


def _extract_name_alternatives(
    text_col: str, name_mapping: Mapping[str, str]
) -> Column:
    """Extract the parts of all full names in a text as ``|``-prefixed regex alternatives."""
    full_names = F.regexp_extract_all(
        text_col, F.lit(full_name_pattern(sorted(name_mapping))), 1
    )
    parts = F.array_distinct(
        F.flatten(F.transform(full_names, lambda name: F.split(name, " ")))
    )
    parts = F.filter(parts, lambda part: ~part.rlike(rf"\A{NAME_PARTICLE}\z"))
    # Sort descending so the regex tries a hyphenated name before its first half.
    return F.concat_ws("|", F.lit(""), F.sort_array(parts, asc=False))


def _mention_pattern(name_alternatives: Column) -> Column:
    formats = "|".join(
        [
            *CONTEXTUAL_SECRETS,
            *(kind.pattern for kind in FORMATTED_KINDS),
            ASSIGNED_SECRET,
        ]
    )
    return F.concat(
        F.lit(f"{WORD_START}(?:{formats}"), name_alternatives, F.lit(f"){WORD_END}")
    )


def _classify_mention(mention: Column, name_mapping: Mapping[str, str]) -> Column:
    kind = F.when(mention.isin(*name_mapping), "given_name")
    for candidate in _KINDS:
        kind = kind.when(mention.rlike(rf"\A(?:{candidate.pattern})\z"), candidate.name)
    return kind.otherwise("secret")


def _canonical_value() -> Column:
    cases = " ".join(f"WHEN '{kind.name}' THEN {kind.identity}" for kind in _KINDS)
    return F.expr(f"CASE kind {cases} ELSE mention END")


def _hmac(key: str, message: Column) -> Column:
    """Compute the hex HMAC-SHA-256 (RFC 2104) of ``message``, keyed by the SHA-256 of ``key``."""
    padded_key = hashlib.sha256(key.encode()).digest().ljust(64, b"\0")
    inner_key, outer_key = (
        F.lit(bytes(byte ^ pad for byte in padded_key)) for pad in (0x36, 0x5C)
    )
    digest = F.unhex(F.sha2(F.concat(inner_key, message.cast("binary")), 256))
    return F.sha2(F.concat(outer_key, digest), 256)


def _generate_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """Generate a candidate ``surrogate`` for each ``kind``, ``value`` and ``draw`` number."""

    def affix_length_sql(patterns: Mapping[str, str]) -> str:
        cases = (
            f"WHEN '{k}' THEN regexp_extract(value, r'{p}', 0)"
            for k, p in patterns.items()
        )
        return f"length(CASE kind {' '.join(cases)} ELSE '' END)"

    alphabet_cases = " ".join(
        f"WHEN lower(c) RLIKE r'{p}' THEN '{alphabet}'"
        for p, alphabet in ALPHABETS.items()
    )
    scrambled_sql = f"""
        array_join(transform(regexp_extract_all(value, '(?s).', 0), (c, i) -> aggregate(
            array(CASE WHEN i < head OR i >= tail THEN c
                WHEN hexadecimal AND c RLIKE '[a-fA-F]' THEN 'abcdef' {alphabet_cases} ELSE c END),
            '',
            (none, letters) ->
                substr(letters, CAST(pmod(xxhash64(seed, i), length(letters)) AS int) + 1, 1),
            letter -> if(c = lower(c), letter, upper(letter))
        )), '')
    """
    # Preserve each octet's digit count for the first 15 attempts only, as such addresses can run out.
    ipv4_sql = r"""
        array_join(transform(split(value, r'\.'), (octet, i) -> CASE
            WHEN draw >= 15 THEN 1 + pmod(xxhash64(seed, i), 223)
            WHEN length(octet) = 1 THEN 1 + pmod(xxhash64(seed, i), 9)
            WHEN length(octet) = 2 THEN 10 + pmod(xxhash64(seed, i), 90)
            ELSE 100 + pmod(xxhash64(seed, i), if(i = 0, 124, 155))
        END), '.')
    """
    luhn_check_sql = """
        pmod(-aggregate(
            transform(split(substr(reverse(scrambled), 2), ''), (digit, i) ->
                CAST(digit AS int) * (2 - i % 2)),
            0, (total, n) -> total + if(n > 9, n - 9, n)), 10)
    """
    iban_check_sql = """
        98 - aggregate(
            split(substr(scrambled, 5) || left(scrambled, 2) || '00', ''),
            0, (rest, c) -> (rest * if(c > '9', 100, 10) + CAST(conv(c, 36, 10) AS int)) % 97)
    """
    surrogate_sql = f"""
        CASE kind
            WHEN 'ipv4' THEN {ipv4_sql}
            WHEN 'card' THEN left(scrambled, length(scrambled) - 1) || {luhn_check_sql}
            WHEN 'iban' THEN overlay(scrambled PLACING format_string('%02d', {iban_check_sql}) FROM 3)
            ELSE scrambled
        END || right(conv(left(seed, 15), 16, 10), CAST(draw DIV {DRAWS_PER_SHAPE} AS int))
    """
    prefix_patterns = {kind.name: rf"\A(?:{kind.head})" for kind in _KINDS if kind.head}
    suffix_patterns = {kind.name: rf"(?:{kind.tail})\z" for kind in _KINDS if kind.tail}
    per_value_fields = F.struct(
        _hmac(key, F.concat_ws(" ", "kind", "draw", "value")).alias("seed"),
        F.expr(f"{affix_length_sql(prefix_patterns)} AS head"),
        F.expr(f"length(value) - {affix_length_sql(suffix_patterns)} AS tail"),
        F.expr(
            r"kind != 'surname' AND value RLIKE r'\A[\p{XDigit}:]+\z' AS hexadecimal"
        ),
    )
    # The inline() generator stops Spark from recomputing these fields for every character.
    prepared = entities.select("*", F.inline(F.array(per_value_fields)))
    scrambled = prepared.withColumn("scrambled", F.expr(scrambled_sql))
    return scrambled.select(
        *_ENTITY_KEYS, "draw", F.expr(surrogate_sql).alias("surrogate")
    )


def _format_surrogate() -> Column:
    """Format ``surrogate`` to match the prefix, separators and letter case of ``mention``.

    Letters and digits are substituted from the right to preserve any dialling prefix.
    """
    mention = F.col("mention")
    value_length = F.length("value")
    surrogate_chars = F.regexp_replace(
        F.left("surrogate", value_length), _SEPARATOR, ""
    )

    def replace_char(char: Column, index: Column) -> Column:
        n_remaining = F.length(
            F.regexp_replace(F.substr(mention, index + 1), _SEPARATOR, "")
        )
        replacement = F.substr(surrogate_chars, -n_remaining, F.lit(1))
        return (
            F.when(
                char.rlike(_SEPARATOR) | (n_remaining > F.length(surrogate_chars)), char
            )
            .when(char == F.lower(char), replacement)
            .otherwise(F.upper(replacement))
        )

    formatted = F.array_join(
        F.transform(F.regexp_extract_all(mention, F.lit("."), 0), replace_char), ""
    )
    return F.when(mention == F.col("value"), F.col("surrogate")).otherwise(
        F.concat(formatted, F.substr("surrogate", value_length + 1))
    )
