"""Handwritten test rows for edge cases that generated data rarely covers.

All names, addresses and malformed lines here are synthetic.
"""

import json
from itertools import cycle

from tests.support import (
    parse_timestamp,
    crm,
    erp,
    landed_file,
    steward_request,
    review,
    stripe,
)

_ADA_ATTRIBUTES = {
    "first_name": "Ada",
    "last_name": "Quill",
    "date_of_birth": "1980-02-29",
}
_HOME_ADDRESS = {
    "address_line_1": "1 Test Row",
    "postal_code": "00001",
    "city": "Testby",
}

# Each key has a version that shares an email with the next key, forming a long transitive chain.
_CHAINED_RECORDS = [
    make_row(
        f"chain{i:02}", email=f"link{i + version}@test.example", loaded=f"{month:02}-03"
    )
    for i, make_row in zip(range(14), cycle([stripe, erp, crm]))
    for version, month in enumerate([1 + i % 12, 12 - i % 12])
]

# Records that all share one office email, with subsets that also match on phone number.
_SHARED_CONTACT_RECORDS = [
    make_row(f"office{i}", email="desk@test.example", phone=f"555-010-000{i % 3}")
    for make_row in (crm, erp, stripe)
    for i in range(8)
]

_CUSTOMERS = [
    *_CHAINED_RECORDS,
    *_SHARED_CONTACT_RECORDS,
    # The same ID in two systems, exact duplicates, and versions with tied update timestamps.
    *[
        crm(
            "same",
            email="same@test.example",
            updated="2024-01-01",
            **_ADA_ATTRIBUTES,
            **_HOME_ADDRESS,
        )
    ]
    * 3,
    crm(
        "same",
        email="SAME@test.example ",
        updated="2024-01-01T00:00:00Z",
        **_ADA_ATTRIBUTES,
    ),
    erp(
        "same",
        email="same@test.example",
        phone="(555) 010-0100",
        updated="2024-05-05",
        **_HOME_ADDRESS,
    ),
    # Names that match only after normalization, with and without another shared blocking key.
    erp(
        "same",
        first_name="ADA",
        last_name="quill!",
        date_of_birth="1980-02-29",
        loaded="12-02",
    ),
    erp(
        "loud",
        first_name="ADA",
        last_name="QUILL",
        date_of_birth="1980-02-29",
        **_HOME_ADDRESS,
    ),
    erp(
        "typo",
        first_name="Adda",
        last_name="Quill",
        date_of_birth="1980-02-29",
        **_HOME_ADDRESS,
    ),
    # Records with no name that share a birth date, and names with no ASCII letters.
    crm("blank", date_of_birth="0001-01-01"),
    erp("blank", date_of_birth="0001-01-01"),
    crm("kana", first_name="ミ", last_name="レ", date_of_birth="1582-10-10"),
    erp("kana", first_name="ミ", last_name="レ", date_of_birth="1582-10-10"),
    # Unusual IDs, one of which sorts differently by UTF-16 code unit than by code point.
    *(
        crm(record_id, email="ids@test.example", city=record_id)
        for record_id in ("￮", "\U0001f600")
    ),
    *(
        stripe(record_id, email="ids@test.example")
        for record_id in ("", " ", "a:b", "a|b", "it's")
    ),
    crm(None, email="ids@test.example"),
    stripe(None, email="ids@test.example"),
    stripe("nothing"),
    # A value that looks like the null sentinel, and a phone number entered in an email field.
    crm("marker", email="~NULL~"),
    erp("marker", phone="5550100199"),
    stripe("marker", email="5550100199"),
    # Late-arriving older versions and a redelivery, around daylight saving time transitions.
    stripe(
        "late", full_name="new", updated="2024-03-10 03:10:00", loaded="03-10 02:30"
    ),
    stripe(
        "late", full_name="old", updated="2024-03-10 02:30:00", loaded="03-10 03:20"
    ),
    stripe(
        "late", full_name="old", updated="2024-03-10 02:30:00", loaded="11-03 01:30"
    ),
    stripe(
        "late", full_name="far", updated="9999-12-31 23:59:59.9999999", loaded="12-01"
    ),
]

_REVIEWS = [
    review(900_001, "ERP:office0", "CRM:office0", "REJECT"),
    review(900_002, "CRM:office1", "CRM:office2", "REJECT"),
    review(900_003, "CRM:chain05", "STRIPE:chain06", "REJECT", decided="07-01"),
    review(900_004, "CRM:same", "ERP:same", "REJECT"),
    *[review(900_005, "ERP:same", "CRM:same", "APPROVE")] * 2,
    review(900_006, "CRM:blank", "CRM:kana", "APPROVE"),
    review(900_007, "CRM:kana", "CRM:kana", "APPROVE"),
    review(900_008, "CRM:kana", "ERP:kana", "APPROVE", decided="02-01"),
    review(900_009, "CRM:marker", "ERP:unknown", "APPROVE"),
    review(900_010, "CRM:blank", "ERP:blank", "approve"),
]

_REQUESTS = [
    steward_request(900_001, "MERGE", "CRM:blank", "ERP:kana"),
    steward_request(900_002, "MERGE", "ERP:kana", "STRIPE:late"),
    steward_request(900_003, "MERGE", "STRIPE:late", "ERP:kana"),
    steward_request(900_004, "MERGE", "CRM:same", "CRM:same"),
    steward_request(900_005, "MERGE", "CRM:same"),
    steward_request(900_006, "UNMERGE", revokes=900_001),
    steward_request(900_007, "UNMERGE", revokes=900_002),
    steward_request(900_008, "UNMERGE", revokes=900_003, made="05-31"),
    steward_request(900_009, "UNMERGE", revokes=900_006),
    steward_request(900_010, "DETACH", "CRM:chain02"),
    steward_request(900_011, "DETACH", "CRM:office0"),
    steward_request(900_012, "DETACH", "WEB:office0"),
    steward_request(900_013, "MERGE", "CRM:chain02", "CRM:marker"),
    steward_request(900_014, "MERGE", "CRM:office0", "ERP:marker", made="06-02"),
]

_HEADER = "customer_id,name,email,phone,country,status,source_updated_ts"
_CONTACT = {
    "contact_id": "T-same",
    "profile": {"name": "Ada Q."},
    "emails": [
        {"address": "text@test.example", "verified": "true"},
        7,
        {"address": "same@test.example", "verified": True},
    ],
}

_FILES = [
    *landed_file(
        "quoting.csv",
        "STRIPE",
        [
            _HEADER,
            'q1,"Quill, ""Ada""",""," 1 ",,ACTIVE,2024-12-30',
            ",,,,,,",
            "",
            " ",
            'q2,"never closed,a,b,c,d,e',
            'q3,"closed"early,a,b,c,d,e',
            "q4,too,few",
            "q5,a,b,c,d,e,f,too many",
            "q6,back\\slash,#,null,NULL,\\N,",
        ],
    ),
    *landed_file("resent.csv", "STRIPE", [_HEADER, "r,,,,,,"], checksum="quoting.csv"),
    *landed_file(
        "other.csv", "CRM", ["header", "c" + "," * 12], checksum="quoting.csv"
    ),
    *landed_file("header_only.csv", "STRIPE", [_HEADER], status="FAILED"),
    stripe("leftover", file_id="header_only.csv"),
    *landed_file("lost.csv", "STRIPE", [], status="FAILED"),
    stripe("leftover", file_id="lost.csv"),
    *landed_file(
        "shapes.json",
        "STRIPE",
        [
            '{"customer_id": 17, "name": "", "email": null, "phone": true, "x": [[1], {"y": []}]}',
            " {} ",
            '{"customer_id": "j1"} and more',
            '{"customer_id": "j2"}{"customer_id": "j3"}',
            "{'customer_id': 'j4'}",
            '[{"customer_id": "j5"}]',
            '{"Customer_ID": "j6"}',
            "null",
        ],
    ),
    *landed_file(
        "contacts.json",
        "SUPPORT",
        [
            json.dumps(_CONTACT),
            json.dumps(
                {"contact_id": "T-flat", "profile": "none", "emails": {}, "phone": "1"}
            ),
            json.dumps({"contact_id": None, "phone": "2"}),
        ],
        status="LOADED",
    ),
]

_ORDERS = [
    ("orders", {"o_orderkey": 900_001, "o_custkey": None, "o_totalprice": 1.5}),
    (
        "orders",
        {
            "o_orderkey": 900_002,
            "o_custkey": 12_345_678_901,
            "o_orderdate": parse_timestamp("01-01"),
        },
    ),
    erp("12345678901"),
    erp("1234567890", first_name="Cut", last_name="Short"),
]

ROWS = [*_CUSTOMERS, *_REVIEWS, *_REQUESTS, *_FILES, *_ORDERS]
