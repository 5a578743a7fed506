"""Repair of event fields that can be restored from the rest of the row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventcurate.functions.time import utc_date
from eventcurate.schemas import ALLOWED_EVENT_TYPES

# White space of any kind and the zero-width space, at either end of a text.
_BLANK_ENDS = r"^[\s\p{Z}\x{200B}]+|[\s\p{Z}\x{200B}]+\z"


def repair_events(curated: DataFrame) -> DataFrame:
    """Curated events with restored fields and a flag ``valid``; repairing twice changes nothing.

    * a null ``user_id`` is taken from a session id of the form <user>-<number>;
    * ``event_type`` loses blanks at its ends and becomes lower case, if that
      makes it an allowed type;
    * a ``country`` of two ASCII letters becomes upper case;
    * ``event_dt`` is the UTC date of ``event_ts``, where there is one.

    An event is valid if it has a user and a date and its type is allowed.
    """
    from_session = F.regexp_extract("session_id", r"^([0-9]+)-[0-9]+\z", 1).try_cast("bigint")
    plain = F.lower(F.regexp_replace("event_type", _BLANK_ENDS, ""))
    repaired = curated.withColumns({
        "user_id": F.coalesce("user_id", from_session),
        "event_type": F.when(plain.isin(ALLOWED_EVENT_TYPES), plain).otherwise(F.col("event_type")),
        "country": F.when(F.col("country").rlike(r"^[A-Za-z]{2}\z"), F.upper("country")).otherwise(F.col("country")),
        "event_dt": F.coalesce(utc_date("event_ts"), "event_dt"),
    })
    valid = F.col("user_id").isNotNull() & F.col("event_dt").isNotNull() & F.col("event_type").isin(ALLOWED_EVENT_TYPES)
    return repaired.withColumn("valid", F.coalesce(valid, F.lit(False)))
