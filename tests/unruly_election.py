"""Generate synthetic election data with a high rate of edge cases.

Values have low cardinality, so ties, name collisions, duplicates and boundary values are frequent. The data is skewed,
with about a third of input rows belonging to one voter. Timestamps are out of order, and some text is deliberately
malformed.
"""

import random
from collections.abc import Callable
from datetime import date, datetime

from tests.builders import at, ballot, candidate, change, message, response, vote, voter

OVER_MAX_LENGTH_TEXT = "x" * 256
MAX_LENGTH_TEXT = "\U0001f5f3" * 255

_NAMES = [
    "Ann Lee",
    "ann  lee ",
    "Anne Lee",
    "An Le",
    "Zoë Öst",
    "Zoë Öst",
    'Bo "B\\" \n Ek',
    "",
    " ",
    None,
]
_STATES = [
    "Kent",
    "Kent",
    "Kent",
    "kent",
    "Kent ",
    "Fife/Isles",
    "Évora",
    "50% = half",
    "",
    None,
]
_BIRTH_DATES = [
    date(1980, 5, 1),
    date(2006, 3, 12),
    date(2006, 3, 13),
    date(2004, 2, 29),
    date(1900, 1, 1),
    None,
]
_MALFORMED_PAYLOADS = [
    None,
    b"",
    b" ",
    b"null",
    b"[]",
    b"{} {}",
    b'{"vote": 1',
    b'{"note": "\xe9"}',
    b"relay down",
]
_WRONG_TYPE_PAYLOADS = [
    {"vote": "1", "registered_age": 1.5, "total_votes": "7"},
    {"voting_time": "soon", "count": 2**63},
]


def generate_dirty_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every table, keyed by table name."""
    return _DirtyDataGenerator(seed).tables()


class _DirtyDataGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.voter_ids = [f"v{number:02}" for number in range(90)] + ["", "é", "Z"]
        self.candidate_ids = ["c0", "c1", "c2", "C3", "idle"]

    def tables(self) -> dict[str, list[dict]]:
        parties = ["Bear", "Tiger", "Eagle", None, "bear"]
        voted_ids = self.random.sample(self.voter_ids[1:], 55) + ["stranger"]
        return {
            "candidates": [
                candidate(id_, party_affiliation=party)
                for id_, party in zip(self.candidate_ids, parties)
            ],
            "voters": [voter(id_, **self.details()) for id_ in self.voter_ids],
            "votes": [
                vote(id_, self.candidate_id() or "c0", **self.choice())
                for id_ in voted_ids
            ],
            "voter_profiles": self.with_copies(
                [self.response(seq) for seq in self.seqs(200)]
            ),
            "candidate_profiles": self.with_copies(
                [self.response(seq) for seq in self.seqs(30)]
            ),
            "ballots": self.with_copies([self.ballot(seq) for seq in self.seqs(400)]),
            "roll_changes": [self.change(seq) for seq in self.seqs(400)],
            "voter_messages": self.topic(
                300, lambda: {"voter_id": self.voter_id(), **self.details()}
            ),
            "vote_messages": self.topic(400, self.vote_content),
            "tally_messages": self.topic(
                250, lambda: {**self.labels(), "total_votes": self.total()}
            ),
            "turnout_messages": self.topic(
                150,
                lambda: {
                    "state": self.pick(*_STATES),
                    self.pick("count", "total_votes"): self.total(),
                },
            ),
        }

    def pick(self, *options: object) -> object:
        return self.random.choice(options)

    def mostly(self, default: object, *edge_cases: object) -> object:
        return default if self.random.random() < 0.85 else self.pick(*edge_cases)

    def seqs(self, count: int) -> list[int]:
        return self.random.sample(range(-1000, 5000), count)

    def with_copies(self, rows: list[dict]) -> list[dict]:
        return rows + self.random.choices(rows, k=len(rows) // 5)

    def time(self) -> datetime:
        hours = self.pick(0, 0, 1, 23, 24, 25, 50)
        minutes = self.pick(0, 5, 10, 14, 30, 31, 59)
        return at(
            hours=hours, minutes=minutes, seconds=self.mostly(0, 1, 59, 0.001, 59.999)
        )

    def voter_id(self) -> str | None:
        registered_id = self.pick(
            "v00", self.pick(*self.voter_ids), self.pick(*self.voter_ids)
        )
        return self.mostly(
            registered_id,
            None,
            "V01",
            "v02 ",
            OVER_MAX_LENGTH_TEXT,
            "new1",
            "new2",
            "new3",
        )

    def candidate_id(self) -> str | None:
        return self.mostly(
            self.pick(*self.candidate_ids[:-1]),
            None,
            "nobody",
            "",
            OVER_MAX_LENGTH_TEXT,
        )

    def total(self) -> int | None:
        return self.mostly(self.random.randint(-1, 9), None, 2**40)

    def choice(self) -> dict:
        return {
            "voting_time": self.mostly(self.time(), None),
            "vote": self.mostly(1, None, 0, -3, 2),
        }

    def labels(self) -> dict:
        return {
            "candidate_id": self.candidate_id(),
            "candidate_name": self.mostly("Name", None, "name"),
        }

    def details(self) -> dict:
        return {
            "voter_name": self.pick(*_NAMES),
            "date_of_birth": self.pick(*_BIRTH_DATES),
            "gender": self.pick("female", "male", None),
            "nationality": self.mostly(
                "XA", None, MAX_LENGTH_TEXT, OVER_MAX_LENGTH_TEXT
            ),
            "address_street": self.mostly("1 High St", " 1 HIGH ST ", "", None),
            "address_city": self.mostly("Deal", "deal", "Rye", None),
            "address_state": self.pick(*_STATES),
            "address_country": self.mostly("Albion", None),
            "address_postcode": self.mostly("007", "", None),
            "email": self.mostly(
                f"{self.random.randint(0, 70)}@post.example",
                " 1@POST.example",
                " ",
                None,
            ),
            "phone_number": self.mostly(
                f"000-{self.random.randint(0, 70)}", "(000) 1", "none", None
            ),
            "picture": self.pick(None, OVER_MAX_LENGTH_TEXT),
            "registered_age": self.pick(0, 3, None),
        }

    def ballot(self, seq: int) -> dict:
        return ballot(
            seq,
            self.voter_id(),
            self.candidate_id(),
            received_at=self.time(),
            **self.choice(),
        )

    def change(self, seq: int) -> dict:
        change_type = self.mostly(
            self.pick("insert", "update", "update", "delete"), "UPDATE", None
        )
        fields = {
            name: self.mostly(value, None) for name, value in self.details().items()
        }
        return change(seq, change_type, self.mostly(self.voter_id(), None), **fields)

    def response(self, seq: int) -> dict:
        row = response(
            seq,
            self.pick("new1", self.voter_id(), f"new{self.random.randint(2, 30)}"),
            status_code=self.mostly(200, 503, None),
            name={
                "first": self.pick("Ann", "", None),
                "last": self.mostly("Lee", None, OVER_MAX_LENGTH_TEXT),
            },
            dob={
                "date": self.mostly(
                    "1980-05-01T23:59:59.000Z", "1980-02-30T00:00:00Z", "1980-5-1", None
                )
            },
            location=self.mostly(
                {"street": {"number": 7, "name": "Elm"}, "postcode": 70}, None, {}
            ),
            registered={"age": self.mostly(3, None, "3")},
        )
        return row | {
            "body": self.mostly(
                row["body"], None, "", "<html>", '{"results": []}', row["body"][:-1]
            )
        }

    def vote_content(self) -> dict:
        address = self.mostly(
            {}, {"address": {"state": self.pick(*_STATES)}}, {"address": None}
        )
        return {
            "voter_id": self.voter_id(),
            **self.details(),
            **self.labels(),
            **self.choice(),
            **address,
        }

    def topic(self, count: int, payload_factory: Callable[[], dict]) -> list[dict]:
        return [
            message(
                seq,
                self.mostly(
                    payload_factory(), *_MALFORMED_PAYLOADS, *_WRONG_TYPE_PAYLOADS
                ),
                self.time(),
            )
            for seq in self.seqs(count)
        ]
