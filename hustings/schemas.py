"""Schemas for all tables and messages, declared once to prevent drift between writers and readers."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()
BYTES = BinaryType()


def struct(*schemas: StructType, **fields: DataType) -> StructType:
    """Merge ``schemas``, then ``fields``, into one schema. A repeated name keeps its position and takes the last type."""
    field_types = {
        field.name: field.dataType for schema in schemas for field in schema
    } | fields
    return StructType(
        [StructField(name, data_type) for name, data_type in field_types.items()]
    )


# Parties that can be assigned to a new candidate.
PARTIES = ("Bear", "Tiger", "Eagle")

# Maximum length in characters of text columns in stored tables, except for the columns listed below.
MAX_TEXT_LENGTH = 255
UNBOUNDED_TEXT_COLUMNS = ("promises", "photo_url", "picture")

# Stored tables.
CANDIDATES_SCHEMA = struct(
    candidate_id=TEXT,
    candidate_name=TEXT,
    party_affiliation=TEXT,
    place_of_birth=TEXT,
    promises=TEXT,
    photo_url=TEXT,
)
VOTERS_SCHEMA = struct(
    voter_id=TEXT,
    voter_name=TEXT,
    date_of_birth=DATE,
    gender=TEXT,
    nationality=TEXT,
    registration_number=TEXT,
    address_street=TEXT,
    address_city=TEXT,
    address_state=TEXT,
    address_country=TEXT,
    address_postcode=TEXT,
    email=TEXT,
    phone_number=TEXT,
    picture=TEXT,
    registered_age=INT,
)
VOTES_SCHEMA = struct(voter_id=TEXT, candidate_id=TEXT, voting_time=TIMESTAMP, vote=INT)
ELECTION_TABLE_SCHEMAS = {
    "candidates": CANDIDATES_SCHEMA,
    "voters": VOTERS_SCHEMA,
    "votes": VOTES_SCHEMA,
}

BOUNDED_TEXT_COLUMNS = tuple(
    field.name
    for field in struct(CANDIDATES_SCHEMA, VOTERS_SCHEMA, VOTES_SCHEMA)
    if field.dataType == TEXT and field.name not in UNBOUNDED_TEXT_COLUMNS
)

# Raw input. ``seq`` is the arrival order.
RESPONSES_SCHEMA = struct(seq=BIGINT, status_code=INT, body=TEXT, fetched_at=TIMESTAMP)
BALLOTS_SCHEMA = struct(struct(seq=BIGINT), VOTES_SCHEMA, received_at=TIMESTAMP)
ROLL_CHANGES_SCHEMA = struct(
    struct(seq=BIGINT, change_kind=TEXT), VOTERS_SCHEMA, requested_at=TIMESTAMP
)
MESSAGES_SCHEMA = struct(
    seq=BIGINT, msg_key=TEXT, payload=BYTES, published_at=TIMESTAMP
)

# Fields that registration reads from a profile service response.
PROFILE_SCHEMA = struct(
    login=struct(uuid=TEXT, username=TEXT, sha256=TEXT),
    name=struct(first=TEXT, last=TEXT),
    gender=TEXT,
    nat=TEXT,
    email=TEXT,
    phone=TEXT,
    dob=struct(date=TEXT),
    registered=struct(age=INT),
    picture=struct(large=TEXT),
    location=struct(
        street=struct(number=TEXT, name=TEXT),
        city=TEXT,
        state=TEXT,
        country=TEXT,
        postcode=TEXT,
        timezone=struct(description=TEXT),
    ),
)
RESPONSE_BODY_SCHEMA = struct(results=ArrayType(PROFILE_SCHEMA))

# A published vote event, enriched with all voter and candidate columns.
VOTE_EVENT_SCHEMA = struct(VOTERS_SCHEMA, CANDIDATES_SCHEMA, VOTES_SCHEMA)

# Read schemas for JSON payloads. Some vote producers nest the address and add two campaign fields.
ADDRESS_SCHEMA = struct(street=TEXT, city=TEXT, state=TEXT, country=TEXT, postcode=TEXT)
ADDRESS_COLUMNS = tuple(f"address_{name}" for name in ADDRESS_SCHEMA.names)
CANDIDATE_LABELS_SCHEMA = struct(
    candidate_id=TEXT, candidate_name=TEXT, party_affiliation=TEXT, photo_url=TEXT
)

VOTER_MESSAGE_SCHEMA = struct(VOTERS_SCHEMA, date_of_birth=TEXT)
VOTE_MESSAGE_SCHEMA = struct(
    VOTER_MESSAGE_SCHEMA,
    CANDIDATES_SCHEMA,
    struct(biography=TEXT, campaign_platform=TEXT),
    VOTES_SCHEMA,
    address=ADDRESS_SCHEMA,
)
TALLY_MESSAGE_SCHEMA = struct(CANDIDATE_LABELS_SCHEMA, total_votes=BIGINT)
TURNOUT_MESSAGE_SCHEMA = struct(state=TEXT, count=BIGINT, total_votes=BIGINT)
TOPIC_SCHEMAS = {
    "voter_messages": VOTER_MESSAGE_SCHEMA,
    "vote_messages": VOTE_MESSAGE_SCHEMA,
    "tally_messages": TALLY_MESSAGE_SCHEMA,
    "turnout_messages": TURNOUT_MESSAGE_SCHEMA,
}

# Schemas of all datasets that an election data directory can contain, keyed by table name.
DATASET_SCHEMAS = {
    **ELECTION_TABLE_SCHEMAS,
    "voter_profiles": RESPONSES_SCHEMA,
    "candidate_profiles": RESPONSES_SCHEMA,
    "ballots": BALLOTS_SCHEMA,
    "roll_changes": ROLL_CHANGES_SCHEMA,
    **dict.fromkeys(TOPIC_SCHEMAS, MESSAGES_SCHEMA),
}
