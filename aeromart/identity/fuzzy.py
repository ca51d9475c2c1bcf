"""Fuzzy matching of accounts that belong to the same person.

A shared phone alone may indicate a family or an office, and a shared name alone is usually
coincidence. Two accounts match when both a contact detail and the name agree, allowing for typos in
either. All historical versions of an account are considered, so later changes to its details do
not prevent a match.

Each rule generates join keys that matching accounts share. This avoids pairwise comparisons, so
very common names and phone numbers do not need to be excluded.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeromart import schemas
from aeromart.functions.text import extract_pattern, first_token, fold_letters
from aeromart.identity.linking import (
    normalize_email,
    group_linked_accounts,
    normalize_phone,
    filter_shared_keys,
)
from aeromart.operators.columns import with_columns_no_pushdown
from aeromart.storage.scratch import materialize

_CONTACT_BLOCKING_KEY = ["kind", "contact"]
_NAME_BLOCKING_KEY = ["first", "last", "country"]
_MATCH_KEY = ["rule", "exact", "variant"]

# Placeholder values treated as a missing name.
_NAME_PLACEHOLDERS = ["", "na", "null", "none", "unknown"]

# Shorter names must match exactly, since a single edit is likely to give a different name.
_MIN_FUZZY_NAME_LENGTH = 4


def resolve_identities(customers: DataFrame, updates: DataFrame) -> DataFrame:
    """Return each account with its ``person_id``, ``accounts`` count and match ``evidence``.

    ``person_id`` is the person's lowest customer ID. ``evidence`` lists the rules that link the
    account to another, and is null for unmatched accounts.
    """
    versions = materialize(_normalize_customer_versions(customers, updates), "versions")
    contacts = F.posexplode(F.array("email", "phone")).alias("kind", "contact")
    contacts = versions.select("customer_id", "first", "last", contacts).dropna(
        subset="contact"
    )
    # Generating spelling variants multiplies rows, so filter to candidate accounts first.
    contact_candidates = materialize(
        filter_shared_keys(contacts, _CONTACT_BLOCKING_KEY).drop("anchor"), "sharing"
    )
    name_candidates = filter_shared_keys(
        versions.dropna(subset=_NAME_BLOCKING_KEY), _NAME_BLOCKING_KEY
    )

    match_keys = _contact_match_keys(contact_candidates).unionByName(
        _name_match_keys(name_candidates)
    )
    links = _drop_self_links(
        filter_shared_keys(materialize(match_keys, "keys"), _MATCH_KEY)
    ).drop("exact", "variant")
    links = materialize(
        links.unionByName(_link_by_surname(contact_candidates)).distinct(), "links"
    )

    endpoints = links.select(
        F.explode(F.array("customer_id", "anchor")).alias("customer_id"), "rule"
    )
    rule_names = F.array_join(F.array_sort(F.collect_set("rule")), ", ")
    evidence = endpoints.groupBy("customer_id").agg(rule_names.alias("evidence"))
    identities = group_linked_accounts(versions.select("customer_id").distinct(), links)
    return identities.toDF("customer_id", "person_id", "accounts").join(
        evidence, "customer_id", "left"
    )


def _normalize_customer_versions(customers: DataFrame, updates: DataFrame) -> DataFrame:
    columns = schemas.CUSTOMER.names
    versions = (
        customers.select(*columns)
        .union(updates.select(*columns))
        .dropna(subset="customer_id")
    )
    name_columns = {
        "first": fold_letters(first_token(F.col("first_name"))),
        "last": fold_letters(F.substring_index("last_name", ",", 1)),
    }
    return with_columns_no_pushdown(versions, name_columns).select(
        "customer_id",
        *[
            F.when(~F.col(name).isin(_NAME_PLACEHOLDERS), F.col(name)).alias(name)
            for name in name_columns
        ],
        F.regexp_replace(normalize_email(), r"\+[^@]*+@", "@").alias("email"),
        F.regexp_replace(normalize_phone(), r"\A0++", "").alias("phone"),
        F.upper("country_code").alias("country"),
    )


def _contact_match_keys(candidates: DataFrame) -> DataFrame:
    """Build match keys for accounts with the same email or phone and a similar name."""
    first, last = F.col("first"), F.col("last")
    sorted_name = F.when(first < last, F.concat(first, F.lit(" "), last))
    sorted_name = sorted_name.otherwise(F.concat(last, F.lit(" "), first))
    rules = [
        _build_match_rule("contact and first name", first, _allows_fuzzy_match(first)),
        _build_match_rule("contact and full name", sorted_name, F.lit(False)),
    ]
    return _keys(candidates, _CONTACT_BLOCKING_KEY, rules)


def _name_match_keys(candidates: DataFrame) -> DataFrame:
    """Build match keys for accounts with the same full name and country and a similar contact."""
    local_part = extract_pattern(F.col("email"), r"\A([^@]++)@")
    rules = [
        # People with the same name often pick the same email local part, so require a digit in it.
        _build_match_rule(
            "name and mailbox",
            F.when(local_part.rlike("[0-9]"), local_part),
            F.lit(False),
        ),
        _build_match_rule("name and similar phone", F.col("phone"), F.lit(True)),
    ]
    return _keys(candidates, _NAME_BLOCKING_KEY, rules)


def _link_by_surname(candidates: DataFrame) -> DataFrame:
    """Link accounts by shared contact and similar surname when first names cannot be compared.

    A missing or non-Latin first name neither confirms nor rules out a match. Such an account links
    to only one account with its surname, so it cannot transitively merge two relatives.
    """
    has_latin_first_name = F.coalesce(F.col("first").rlike("[a-z]"), F.lit(False))
    rule = _build_match_rule(
        "contact and surname", F.col("last"), _allows_fuzzy_match(F.col("last"))
    )
    surname_keys = _keys(
        candidates.withColumn("named", has_latin_first_name),
        _CONTACT_BLOCKING_KEY,
        [rule],
        keep=["named"],
    )

    customer_id = F.col("customer_id")
    anchor_id = F.coalesce(
        F.min(F.when(F.col("named"), customer_id)), F.min(customer_id)
    )
    anchors = surname_keys.groupBy(*_MATCH_KEY).agg(
        anchor_id.alias("anchor"), F.bool_and("named").alias("all")
    )
    fallback_anchors = materialize(anchors.where(~F.col("all")), "leaders")
    links = _drop_self_links(
        surname_keys.where(~F.col("named")).join(fallback_anchors, _MATCH_KEY)
    )
    return links.groupBy("customer_id", "rule").agg(F.min("anchor").alias("anchor"))


def _build_match_rule(name: str, text: Column, allow_fuzzy: Column) -> Column:
    """Build a rule that matches ``text`` exactly, or within one edit where ``allow_fuzzy``."""
    return F.struct(
        F.lit(name).alias("rule"), text.alias("text"), allow_fuzzy.alias("tolerant")
    )


def _allows_fuzzy_match(name: Column) -> Column:
    return F.length(name) >= _MIN_FUZZY_NAME_LENGTH


def _keys(
    df: DataFrame,
    blocking_columns: list[str],
    rules: list[Column],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Generate keys shared by accounts that agree on ``blocking_columns`` and match on any rule.

    Fuzzy rules use symmetric deletion: the variants are the original text and each of its
    single-character deletions. Two strings share a variant if one character was inserted, deleted,
    substituted or moved.
    """
    passthrough_columns = ["customer_id", *keep]
    rule_values = df.select(
        *passthrough_columns,
        F.xxhash64(*blocking_columns).alias("exact"),
        F.inline(F.array(*rules)),
    )
    past_end_position = F.length("text") + 1
    delete_positions = F.sequence(
        F.when(F.col("tolerant"), 1).otherwise(past_end_position), past_end_position
    )
    variant_hash = F.xxhash64(F.overlay("text", F.lit(""), F.col("gap"), 1))
    variants = rule_values.withColumn("gap", F.explode(delete_positions)).withColumn(
        "variant", variant_hash
    )
    return variants.select(*passthrough_columns, *_MATCH_KEY)


def _drop_self_links(links: DataFrame) -> DataFrame:
    return links.where(F.col("customer_id") != F.col("anchor"))
