"""Pseudonymise PII with keyed surrogates that preserve entity type, gender, script and format."""

from __future__ import annotations

import hmac
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycourse.functions.sql import prevent_pushdown, is_in, text, string_array_literal
from staycourse.llm import entities
from staycourse.llm.corpus import select_document_texts
from staycourse.operators.frames import union_all
from staycourse.session import materialise

NamePools = Mapping[tuple[str, str], Sequence[str]]

_ENTITY_KEY = ["kind", "value"]
_HAS_SEPARATORS = is_in("kind", ["iban", "card", "social_security", "phone"])
_IS_HEXADECIMAL = is_in("kind", ["secret", "ipv6"])
_SEPARATOR_PATTERN = text(r"[ .()-]")
_LETTER_PATTERN = text(r"\p{L}")


def replace_personal_data(
    documents: DataFrame,
    key: str,
    given_names: NamePools | None = None,
    attempts: int = 8,
) -> DataFrame:
    """Replace the names, addresses, numbers and secrets that the `entities` patterns match.

    An entity maps to the same surrogate in every document, regardless of case or separators. A name
    detected with a title or as a full name is also replaced where it appears alone or in uppercase
    in the same document. Surrogates are unique per entity. A known given name maps to another name
    in its pool; no other surrogate equals a value in the corpus. Letters in scripts not listed in
    `entities` are replaced with Latin letters. If all `attempts` candidates for an entity collide
    because its format has too few unused values, it gets a placeholder such as `<ip-…>`.
    Keep both the key and any logged query plans secret.

    Returns `doc_id`, `text` and `n_replaced`. Text without entities is unchanged and null text
    becomes an empty string. See `corpus` for how irregular rows are handled.
    """
    pools = entities.GIVEN_NAMES if given_names is None else given_names
    texts_df = select_document_texts(documents)
    mentions_df = materialise(find_mentions(texts_df, pools))
    surrogates_df = assign_surrogates(
        mentions_df.select(*_ENTITY_KEY).distinct(), key, pools, attempts
    )
    replacement_expr = f"struct(place, {_apply_mention_format()} AS new) AS placed"
    replacements_df = (
        mentions_df.join(surrogates_df, _ENTITY_KEY)
        .selectExpr("doc_id", "kind", "mention", replacement_expr)
        .groupBy("doc_id")
        .agg(
            F.expr("sort_array(collect_list(placed)).new AS replacements"),
            F.expr("collect_set(IF(kind = 'name', mention, NULL)) AS names"),
        )
    )
    segments_expr = f"split(text, {_build_mention_pattern('names')})"
    rewritten_expr = f"array_join(zip_with({segments_expr}, replacements, (a, b) -> concat_ws('', a, b)), '')"
    return texts_df.join(replacements_df, "doc_id", "left").selectExpr(
        "doc_id",
        f"IF(replacements IS NULL, text, {rewritten_expr}) AS text",
        "coalesce(array_size(replacements), 0) AS n_replaced",
    )


def find_mentions(texts_df: DataFrame, pools: NamePools) -> DataFrame:
    """Return each `mention` with its index in the document (`place`), `kind` and normalised `value`."""
    person_pattern = text(
        entities.build_person_pattern(name for pool in pools.values() for name in pool)
    )
    persons_expr = f"array_join(regexp_extract_all(text, {person_pattern}, 0), ' ')"
    name_parts_expr = f"regexp_extract_all({persons_expr}, {text(entities.CAPITALISED_WORD_PATTERN)}, 0)"
    kind_cases = " ".join(
        f"WHEN mention RLIKE {text(f'^(?:{pattern})$')} THEN '{kind}'"
        for kind, pattern in entities.IDENTIFIER_PATTERNS.items()
    )
    mentions_expr = f"regexp_extract_all(text, {_build_mention_pattern('names')}, 0)"
    stripped_expr = f"IF({_HAS_SEPARATORS}, regexp_replace(mention, {_SEPARATOR_PATTERN}, ''), mention)"
    return (
        texts_df.selectExpr(
            "*",
            f"array_except({name_parts_expr}, {string_array_literal(entities.TITLES)}) AS names",
        )
        .withColumn(
            "names", F.expr("array_union(names, transform(names, name -> upper(name)))")
        )
        .selectExpr("doc_id", f"posexplode({mentions_expr}) AS (place, mention)")
        .selectExpr("*", f"CASE {kind_cases} ELSE 'name' END AS kind")
        .selectExpr("*", f"lower({stripped_expr}) AS value")
    )


def assign_surrogates(
    entities_df: DataFrame, key: str, pools: NamePools, attempts: int
) -> DataFrame:
    """Assign a unique `surrogate` to each distinct `kind` and `value`.

    A candidate is rejected if it equals a real value or is already assigned. When several entities
    generate the same candidate, the one with the smallest value keeps it and the others retry.
    """
    secret = hmac.new(key.encode(), b"surrogates", "sha256").hexdigest()
    entities_df = materialise(entities_df)
    name_map = _rotate_name_pools(pools, key)
    pairs_expr = f"inline(arrays_zip({string_array_literal(name_map)}, {string_array_literal(name_map.values())}))"
    given_names_df = entities_df.sparkSession.sql(
        f"SELECT 'name' AS kind, {pairs_expr} AS (value, surrogate)"
    )
    real_values_df = entities_df.selectExpr("kind", "value AS surrogate")
    assigned_dfs = [given_names_df]
    pending_df = entities_df.join(given_names_df, _ENTITY_KEY, "left_anti")
    for attempt in range(attempts):
        used_df = union_all([real_values_df, *assigned_dfs]).select("kind", "surrogate")
        available_df = _generate_candidates(pending_df, secret, attempt).join(
            used_df, ["kind", "surrogate"], "left_anti"
        )
        accepted_df = materialise(
            available_df.groupBy("kind", "surrogate").agg(F.min("value").alias("value"))
        )
        assigned_dfs.append(accepted_df)
        pending_df = materialise(pending_df.join(accepted_df, _ENTITY_KEY, "left_anti"))
        if pending_df.isEmpty():
            break
    placeholder_expr = f"concat('<', kind, '-', left({_seed_expr(secret, attempts)}, 32), '>') AS surrogate"
    return union_all([*assigned_dfs, pending_df.selectExpr("*", placeholder_expr)])


def _build_mention_pattern(names_col: str) -> str:
    """Build a SQL expression for a regex matching any identifier or any of a document's names.

    Names contain only letters, so they need no escaping.
    """
    identifiers = text(
        f"{entities.WORD_START}(?:{'|'.join(entities.IDENTIFIER_PATTERNS.values())}"
    )
    return f"concat(concat_ws('|', {identifiers}, {names_col}), {text(')' + entities.WORD_END)})"


def _rotate_name_pools(pools: NamePools, key: str) -> dict[str, str]:
    """Map each given name to the next name in its pool, ordered by keyed hash.

    A name that appears in several pools uses the first one.
    """
    name_map: dict[str, str] = {}
    for pool in pools.values():
        names = {name.lower() for name in pool} - name_map.keys()
        shuffled = sorted(
            names, key=lambda name: hmac.digest(key.encode(), name.encode(), "sha256")
        )
        if len(shuffled) > 1:
            name_map.update(zip(shuffled, shuffled[1:] + shuffled[:1], strict=True))
    return name_map


def _seed_expr(secret: str, attempt: int) -> str:
    return f"sha2(concat_ws(':', '{secret}', {attempt}, kind, value), 256)"


def _generate_candidates(pending_df: DataFrame, secret: str, attempt: int) -> DataFrame:
    """Randomise each value, keeping the prefix and suffix that mark its country, network or gender."""
    token_prefix = (
        f"regexp_extract(value, {text(f'(?i)^{entities.TOKEN_PREFIX_PATTERN}')}, 0)"
    )
    prefix_length = f"""CASE kind WHEN 'card' THEN 1 WHEN 'ipv6' THEN 1 WHEN 'iban' THEN 2
        WHEN 'token' THEN length({token_prefix}) ELSE IF(value LIKE '+%', 3, 0) END"""
    suffix = f"""CASE kind
        WHEN 'email' THEN substring_index(value, '.', -1)
        WHEN 'name' THEN regexp_extract(substr(value, 3), {text(entities.GENDERED_SUFFIX_PATTERN)}, 0)
        ELSE '' END"""
    char_classes = string_array_literal([entities.DIGITS, *entities.LETTER_CLASSES])
    hex_letters = text(entities.HEX_LETTERS)
    alphabet = f"""CASE
        WHEN {_IS_HEXADECIMAL} AND contains({hex_letters}, c) THEN {hex_letters}
        ELSE get(filter({char_classes}, a -> contains(a, c)), 0) END"""
    alphabet_char = "substr(alphabets[i], int(pmod(xxhash64(seed, i), length(alphabets[i]))) + 1, 1)"
    random_char = f"coalesce({alphabet_char}, IF(c RLIKE {_LETTER_PATTERN}, {_random_letter_in_script('c', 'xxhash64(seed, i)')}, c))"
    output_char = f"IF(i < head OR i >= length(value) - length(tail), c, {random_char})"
    random_value = (
        f"array_join(transform(split(value, ''), (c, i) -> {output_char}), '')"
    )
    octets = "transform(sequence(1, 4), i -> pmod(xxhash64(seed, i), IF(i = 1, 223, 254)) + 1)"
    surrogate = f"""CASE kind
        WHEN 'ip' THEN array_join(CAST({octets} AS array<string>), '.')
        WHEN 'card' THEN {_with_luhn_digit("drawn")}
        WHEN 'iban' THEN {_with_iban_digits("drawn")}
        ELSE drawn END"""
    return (
        pending_df.selectExpr(
            "*",
            f"{_seed_expr(secret, attempt)} AS seed",
            f"{prefix_length} AS head",
            f"{suffix} AS tail",
            f"transform(split(value, ''), c -> {alphabet}) AS alphabets",
        )
        .selectExpr("*", f"{random_value} AS drawn")
        .selectExpr(*_ENTITY_KEY, f"{prevent_pushdown(surrogate)} AS surrogate")
    )


def _random_letter_in_script(letter: str, hash_expr: str) -> str:
    """Build SQL that picks a letter by hash from `letter`'s script, or else a Latin consonant."""

    def build_range_case(first: int, last: int) -> str:
        code_point = (
            f"lpad(hex({first} + pmod({hash_expr}, {last - first + 1})), 4, '0')"
        )
        random_letter = f"decode(unhex({code_point}), 'UTF-16BE')"
        return f"WHEN ascii({letter}) BETWEEN {first} AND {last} THEN {random_letter}"

    range_cases = " ".join(
        build_range_case(*map(ord, bounds))
        for bounds in entities.SCRIPT_RANGES.values()
    )
    position = f"int(pmod({hash_expr}, {len(entities.CONSONANTS)})) + 1"
    return f"CASE {range_cases} ELSE substr({text(entities.CONSONANTS)}, {position}, 1) END"


def _with_luhn_digit(number: str) -> str:
    payload = f"left({number}, length({number}) - 1)"
    doubled = "array(0, 2, 4, 6, 8, 1, 3, 5, 7, 9)[int(d)]"
    terms = f"transform(split(reverse({payload}), ''), (d, i) -> IF(i % 2 = 0, {doubled}, int(d)))"
    return f"concat({payload}, pmod(-aggregate({terms}, 0, (total, term) -> total + term), 10))"


def _with_iban_digits(iban: str) -> str:
    rearranged = f"split(concat(substr({iban}, 5), left({iban}, 2), '00'), '')"
    mod97_step = "(rest * IF(c > '9', 100, 10) + int(conv(c, 36, 10))) % 97"
    check_digits = f"lpad(string(98 - aggregate({rearranged}, 0, (rest, c) -> {mod97_step})), 2, '0')"
    return f"concat(left({iban}, 2), {check_digits}, substr({iban}, 5))"


def _apply_mention_format() -> str:
    """Build SQL that applies the mention's separators and capitalisation to its surrogate."""
    offset = f"IF({_HAS_SEPARATORS}, length(regexp_replace(left(mention, i), {_SEPARATOR_PATTERN}, '')), i)"
    surrogate_char = f"substr(surrogate, {offset} + 1, 1)"
    output_char = f"""CASE WHEN {_HAS_SEPARATORS} AND c RLIKE {_SEPARATOR_PATTERN} THEN c
        WHEN c <> lower(c) THEN upper({surrogate_char}) ELSE {surrogate_char} END"""
    formatted = (
        f"array_join(transform(split(mention, ''), (c, i) -> {output_char}), '')"
    )
    return f"""CASE WHEN kind = 'ip' OR surrogate LIKE '<%' THEN surrogate
        WHEN kind = 'name' AND mention = upper(mention) THEN upper(surrogate)
        WHEN kind = 'name' AND length(surrogate) <> length(mention) THEN initcap(surrogate)
        ELSE {formatted} END"""
