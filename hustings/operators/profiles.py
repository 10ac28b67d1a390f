"""Transform profile service responses into voter and candidate records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    get,
    inline,
    lit,
    struct,
    try_validate_utf8,
    when,
    zeroifnull,
)

from hustings.functions.draws import uniform_index
from hustings.functions.text import concat_non_null
from hustings.functions.times import leading_date
from hustings.operators.documents import parse_documents
from hustings.operators.integrity import (
    check_ids_not_null,
    check_lengths,
    claim_keys,
    enforce_primary_key,
    apply_rejection_rules,
    resolve_claims,
)
from hustings.schemas import PARTIES, RESPONSE_BODY_SCHEMA

_HTTP_OK = 200
_REJECTION_REASONS = {"taken": "already_registered", "repeated": "duplicate"}


def parse_profiles(responses: DataFrame) -> DataFrame:
    """Parse each response's first result into ``profile``, or reject it as ``failed_call`` or ``bad_body``."""
    validated = apply_rejection_rules(
        parse_documents(responses, try_validate_utf8("body"), RESPONSE_BODY_SCHEMA),
        failed_call=~col("status_code").eqNullSafe(_HTTP_OK),
        bad_body=col("fault").isNotNull() | (zeroifnull(array_size("results")) == 0),
    )
    return validated.select(
        *responses.columns, get("results", 0).alias("profile"), "reason"
    )


def _flatten(
    responses: DataFrame, columns: dict[str, Column], id_col: str
) -> DataFrame:
    # Use a generator so filters reference flat columns. Inlining nested paths makes codegen too large for the JIT.
    flattened = inline(
        array(struct(*(value.alias(name) for name, value in columns.items())))
    )
    return check_lengths(
        check_ids_not_null(
            parse_profiles(responses).select(*responses.columns, "reason", flattened),
            id_col,
        )
    )


def _id_if_valid() -> Column:
    """Return the profile id, or null for a failed or malformed response, whose id cannot be trusted."""
    return when(col("reason").isNull(), col("profile.login.uuid"))


def flatten_voters(responses: DataFrame) -> DataFrame:
    """Add the voter columns to each response, with a rejection ``reason`` if they cannot be stored."""
    columns = {
        "voter_id": _id_if_valid(),
        "voter_name": concat_non_null("profile.name.first", "profile.name.last"),
        "date_of_birth": leading_date(col("profile.dob.date")),
        "gender": col("profile.gender"),
        "nationality": col("profile.nat"),
        "registration_number": col("profile.login.username"),
        "address_street": concat_non_null(
            "profile.location.street.number", "profile.location.street.name"
        ),
        "address_city": col("profile.location.city"),
        "address_state": col("profile.location.state"),
        "address_country": col("profile.location.country"),
        "address_postcode": col("profile.location.postcode"),
        "email": col("profile.email"),
        "phone_number": col("profile.phone"),
        "picture": col("profile.picture.large"),
        "registered_age": col("profile.registered.age"),
    }
    return _flatten(responses, columns, "voter_id")


def flatten_candidates(
    responses: DataFrame, parties: tuple[str, ...] = PARTIES
) -> DataFrame:
    """Like ``flatten_voters``, but for candidates. The party is assigned deterministically from the id."""
    columns = {
        "candidate_id": _id_if_valid(),
        "candidate_name": concat_non_null("profile.name.first", "profile.name.last"),
        "party_affiliation": get(
            lit(list(parties)), uniform_index("profile.login.uuid", len(parties))
        ),
        "place_of_birth": col("profile.location.timezone.description"),
        "promises": col("profile.login.sha256"),
        "photo_url": col("profile.picture.large"),
    }
    return _flatten(responses, columns, "candidate_id")


def claim_ids(applications: DataFrame, voters: DataFrame) -> DataFrame:
    """Return each requested voter id with its first application and whether it is already registered."""
    return claim_keys(
        applications, voters.select("voter_id", "profile_seq"), ["voter_id"]
    )


def resolve_applications(applications: DataFrame, claims: DataFrame) -> DataFrame:
    """Check each application against ``claims``, rejecting id conflicts as ``already_registered`` or ``duplicate``.

    Stored voters are never updated. A late-arriving response that should have taken precedence is ``out_of_order``.
    """
    is_out_of_order = col("seq") < col("profile_seq")
    return resolve_claims(
        applications,
        claims,
        ["voter_id"],
        **_REJECTION_REASONS,
        out_of_order=is_out_of_order
    )


def validate_applications(applications: DataFrame, voters: DataFrame) -> DataFrame:
    """Claim voter ids and resolve conflicts in one step, deduplicating redelivered responses."""
    return enforce_primary_key(
        applications, voters, ["voter_id"], **_REJECTION_REASONS
    ).distinct()
