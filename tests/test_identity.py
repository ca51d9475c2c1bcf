"""Identity resolution tests. All people and contact details are synthetic."""

import re
from collections import Counter, defaultdict

import pytest

from aeromart import schemas
from aeromart.identity import queries
from aeromart.identity.fuzzy import resolve_identities
from tests.support import (
    at,
    create_df,
    sort_rows,
    collect_sorted,
    run_sql,
    find_connected_components,
)


def find_shared_contact_pairs(customers):
    ids_by_contact = defaultdict(list)
    for customer_id, _, _, email, phone, _ in customers:
        email = re.sub(
            "[A-Z]", lambda match: match[0].lower(), (email or "").strip(" ")
        )
        digits = re.sub("[^0-9]", "", phone or "")
        ids_by_contact["email", email or customer_id].append(customer_id)
        ids_by_contact["phone", digits if digits.strip("0") else customer_id].append(
            customer_id
        )
    return [
        (a, b)
        for customer_ids in ids_by_contact.values()
        for a in customer_ids
        for b in customer_ids
    ]


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_identity_groups(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    groups = find_connected_components(
        find_shared_contact_pairs(
            collect_sorted(run_sql(data_dir, "FROM airline_customers"))
        )
    )
    group_sizes = Counter(groups.values())
    expected = sort_rows(
        (customer_id, group_id, group_sizes[group_id])
        for customer_id, group_id in groups.items()
    )
    assert collect_sorted(queries.customer_identity_groups(spark, data_dir)) == expected


def test_fuzzy_matching_links_same_person_but_not_relatives_or_namesakes(spark):
    accounts_by_person = {
        "misspelled and accented": [
            ("Zoë", "Ångström", "zoe@mail.example", "0811111111"),
            ("zoe ", "Angstrm", " ZOE+shop@mail.example", None),
            ("Zoe Maria", "Married", None, "81-111-1111"),
        ],
        "her relative on the same phone": [("Karl", "Ångström", None, "0811111111")],
        "her namesake": [("Zoë", "Ångström", "other@mail.example", "0899999999")],
        "a typo in the first name": [
            ("Jonathan", "Reed", "jr@mail.example", None),
            ("Jonahtan", None, "jr@mail.example", None),
        ],
        "names swapped or missing": [
            ("Wei", "Chen", None, "0822222222"),
            ("Chen", "Wei", None, "0822222222"),
            ("null", "Chen, Jr.", None, "0822222222"),
            ("伟", "Chen", None, "0822222222"),
        ],
        "a new provider and a mistyped phone": [
            ("Omar", "Haddad", "omar77@mail.example", "0833333331"),
            ("Omar", "Haddad", "omar77@post.example", None),
            ("Omar", "Haddad", None, "0833333338"),
        ],
        "details since changed": [
            ("Ines", "Costa", "old@mail.example", None),
            ("Inês", "Costa", "third@mail.example", None),
        ],
        "a short name": [("Al", "Ray", "desk@mail.example", "0000000000")],
        "another short name": [("Ed", "Fox", "desk@mail.example", "0000000000")],
        "nothing known": [(None, None, None, None)],
        "nothing known either": [(None, None, " ", None)],
        "a very long name": [("Bo" * 1500, "X", "bo@mail.example", None)] * 2,
    }
    accounts = [
        (person, *account)
        for person, records in accounts_by_person.items()
        for account in records
    ]
    customers = [
        (customer_id, *account[1:], "TH")
        for customer_id, account in enumerate(accounts)
    ]
    ines_id = next(
        customer_id
        for customer_id, account in enumerate(accounts)
        if account[1] == "Ines"
    )
    updates = [
        (
            1,
            at("2020-01-01"),
            ines_id,
            "Ines",
            "Costa",
            "third@mail.example",
            None,
            "PT",
        ),
        (
            2,
            at("2021-01-01"),
            ines_id,
            "Ines",
            "Costa",
            "fourth@mail.example",
            None,
            "PT",
        ),
        (3, None, None, "Ines", "Costa", "old@mail.example", None, "PT"),
    ]
    matched_df = resolve_identities(
        create_df(spark, customers, schemas.CUSTOMER),
        create_df(spark, updates, schemas.CUSTOMER_UPDATE),
    )
    owners = [account[0] for account in accounts]
    actual = [
        (*fields, evidence is not None)
        for *fields, evidence in collect_sorted(matched_df)
    ]
    assert actual == sort_rows(
        (customer_id, owners.index(owner), owners.count(owner), owners.count(owner) > 1)
        for customer_id, owner in enumerate(owners)
    )


@pytest.mark.parametrize("name", ["Maria", "Al"])
def test_fuzzy_matching_allows_one_edit_only_for_longer_names(spark, name):
    variants = [
        name + "h",
        name[:-1],
        name[:-1] + "x",
        name[1] + name[0] + name[2:],
        name + "nne",
    ]
    customers = [
        (
            2 * pair_id + side,
            (name, variant)[side],
            None,
            f"{pair_id}@mail.example",
            None,
            None,
        )
        for pair_id, variant in enumerate(variants)
        for side in (0, 1)
    ]
    empty_updates_df = create_df(spark, [], schemas.CUSTOMER_UPDATE)
    matched_df = resolve_identities(
        create_df(spark, customers, schemas.CUSTOMER), empty_updates_df
    )
    matched_pairs = [
        person_id // 2
        for customer_id, person_id, *_ in collect_sorted(matched_df)
        if customer_id != person_id
    ]
    assert matched_pairs == ([0, 1, 2, 3] if name == "Maria" else [])


def test_fuzzy_matching_links_most_accounts_with_shared_contact(spark, sample):
    customers = collect_sorted(run_sql(sample, "FROM airline_customers"))
    pairs = [(a, b) for a, b in find_shared_contact_pairs(customers) if a < b]
    person_by_customer = {
        row[0]: row[1]
        for row in collect_sorted(queries.customer_fuzzy_matching(spark, sample))
    }
    assert (
        sum(person_by_customer[a] == person_by_customer[b] for a, b in pairs)
        >= 0.9 * len(pairs)
        > 0
    )
    assert len(set(person_by_customer.values())) >= 0.8 * len(person_by_customer)


@pytest.mark.parametrize("tables", ["awkward", "empty"])
def test_fuzzy_matching_returns_one_row_per_account(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    accounts_sql = """SELECT customer_id FROM airline_customers
                  UNION SELECT customer_id FROM customer_updates WHERE customer_id IS NOT NULL"""
    matched_df = queries.customer_fuzzy_matching(spark, data_dir)
    assert collect_sorted(matched_df.select("customer_id")) == collect_sorted(
        run_sql(data_dir, accounts_sql)
    )
