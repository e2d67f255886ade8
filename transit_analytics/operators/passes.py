"""Electronic passes: application checks, issuing, decisions and the rider's tracker."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.clock import utc_date, utc_wall_clock
from ..schemas import PASS_STATUSES, PASS_TYPES

PASS_PREFIX, PASS_REGION, SERIAL_BASE = "CTP", "RVP", 40000
VALID_DAYS = 30
MIN_IDENTITY_LENGTH = 12
# Price of each pass type in rupees.
PASS_PRICES = {"daily": 50, "monthly": 350, "student": 150, "senior": 175}
# Tracker price label per type; unknown types show the monthly price.
AMOUNT_LABELS = {"monthly": "₹350", "student": "₹150", "senior": "₹175", "daily": "₹50"}
DEFAULT_AMOUNT_LABEL = "₹350"
AUTOPAY = "upi_autopay"
DECIDED_STATUSES = ("active", "rejected")


def distinct_applications(apps: DataFrame) -> DataFrame:
    """Applications submitted twice carry the same id and values; keep one."""
    return apps.distinct()


def validate_applications(apps: DataFrame) -> DataFrame:
    """Flag identity numbers that are missing or shorter than twelve characters as stored."""
    a = distinct_applications(apps)
    ok = F.coalesce(F.length("aadhaar") >= MIN_IDENTITY_LENGTH, F.lit(False))
    reason = (F.when(ok, F.lit(None)).when(F.col("aadhaar").isNull() | (F.col("aadhaar") == ""),
                                           F.lit("identity_missing"))
              .otherwise(F.lit("identity_short")))
    return a.withColumns({"valid": ok, "reason": reason})


def pass_number(application_id: str = "application_id", submitted_at: str = "submitted_at",
                prefix: str = PASS_PREFIX, region: str = PASS_REGION) -> F.Column:
    """``prefix-YEAR-region-NNNNNNN``: UTC year of submission and a serial of at least seven digits."""
    year = F.year(utc_wall_clock(submitted_at))
    return F.format_string(f"{prefix}-%d-{region}-%07d", year, F.col(application_id) + SERIAL_BASE)


def assign_pass_ids(apps: DataFrame, prefix: str = PASS_PREFIX, region: str = PASS_REGION) -> DataFrame:
    """Pass number of every distinct application; distinct applications never share one."""
    return distinct_applications(apps).withColumn("pass_id", pass_number(prefix=prefix, region=region))


def rejection_reason() -> F.Column:
    """First reason an application cannot become a pass, or NULL."""
    return (F.when(F.col("aadhaar").isNull() | (F.col("aadhaar") == ""), F.lit("identity_missing"))
            .when(F.length("aadhaar") < MIN_IDENTITY_LENGTH, F.lit("identity_short"))
            .when(~F.coalesce(F.col("pass_type").isin(*PASS_TYPES), F.lit(False)), F.lit("unknown_pass_type"))
            .when(F.col("holder_name").isNull(), F.lit("holder_name_missing"))
            .when(F.col("mobile").isNull(), F.lit("mobile_missing"))
            .when(F.col("route").isNull(), F.lit("route_missing"))
            .when(F.col("payment").isNull(), F.lit("payment_missing")))


def screen_applications(apps: DataFrame) -> DataFrame:
    """Distinct applications with ``reason`` set for those that cannot be issued."""
    return distinct_applications(apps).withColumn("reason", rejection_reason())


def issue_passes(apps: DataFrame) -> DataFrame:
    """Pending passes for the valid applications, in the pass register's columns.

    Identity numbers are masked to their last four characters, validity runs
    thirty days from the UTC submission date whatever the type, and only the
    ``upi_autopay`` code renews automatically.
    """
    a = screen_applications(apps).where(F.col("reason").isNull())
    price = F.create_map(*[x for k, v in PASS_PRICES.items() for x in (F.lit(k), F.lit(v))])
    valid_from = utc_date("submitted_at")
    return a.select(
        "application_id",
        F.col("application_id").cast("string").alias("id"),
        pass_number().alias("pass_id"),
        "holder_name",
        F.substring(F.col("aadhaar"), -4, 4).alias("aadhaar_last4"),
        "mobile", "pass_type", "route", "cfms_id", "org_name",
        F.col("payment").alias("payment_method"),
        F.try_element_at(price, F.col("pass_type")).cast("decimal(10,2)").alias("amount"),
        F.lit("pending").alias("status"),
        valid_from.alias("valid_from"),
        F.date_add(valid_from, VALID_DAYS).alias("valid_until"),
        (F.col("payment") == AUTOPAY).alias("auto_renewal"),
        F.lit(None).cast("string").alias("rejection_reason"),
        F.lit(None).cast("string").alias("approved_by"),
        F.lit(None).cast("timestamp").alias("approved_at"),
        F.col("submitted_at").alias("created_at"),
        F.lit(None).cast("timestamp").alias("updated_at"),
    )


def pass_status(passes: DataFrame, pass_ids: DataFrame) -> DataFrame:
    """Stored status of each requested pass, with its decision time when active or rejected."""
    wanted = pass_ids.select("pass_id").where(F.col("pass_id").isNotNull()).distinct()
    p = passes.join(wanted, "pass_id", "left_semi")
    return p.withColumn("decided_at", F.when(F.col("status").isin(*DECIDED_STATUSES), F.col("updated_at")))


def latest_active_pass(passes: DataFrame, by: str | None = "mobile") -> DataFrame:
    """Newest pass with status exactly ``active`` per ``by`` (or overall), ignoring validity dates."""
    a = passes.where(F.col("status") == "active")
    newest = F.max(F.struct(F.col("created_at").isNotNull().alias("_d"), "created_at", "id", "pass_id")).alias("_p")
    g = a.groupBy(by).agg(newest) if by else a.agg(newest)
    keys = [by] if by else []
    return g.select(*keys, F.col("_p.id").alias("id"), F.col("_p.pass_id").alias("pass_id"),
                    F.col("_p.created_at").alias("created_at")).where(F.col("id").isNotNull())


def pass_progress(passes: DataFrame) -> DataFrame:
    """Three tracker steps per pass with their state, and the pass's type, amount and payment labels."""
    st = F.col("status")
    step2 = F.when(st.isin("active", "rejected"), F.lit("done")).when(st == "pending", F.lit("current")).otherwise(
        F.lit("todo"))
    step3 = F.when(st == "active", F.lit("done")).otherwise(F.lit("todo"))
    steps = F.array(F.struct(F.lit(1).alias("step"), F.lit("done").alias("state")),
                    F.struct(F.lit(2).alias("step"), step2.alias("state")),
                    F.struct(F.lit(3).alias("step"), step3.alias("state")))
    labels = F.create_map(*[x for k, v in AMOUNT_LABELS.items() for x in (F.lit(k), F.lit(v))])
    pt = F.col("pass_type")
    return passes.select(
        "id", F.explode(steps).alias("_s"),
        F.concat(F.upper(F.substring(pt, 1, 1)), F.substring(pt, 2, 1 << 30), F.lit(" Pass")).alias("type_label"),
        F.coalesce(F.try_element_at(labels, pt), F.lit(DEFAULT_AMOUNT_LABEL)).alias("amount_label"),
        F.when(F.col("payment_method") == AUTOPAY, F.lit("UPI Autopay")).otherwise(F.lit("UPI One-time"))
        .alias("payment_label"),
    ).select("id", F.col("_s.step").alias("step"), F.col("_s.state").alias("state"), "type_label", "amount_label",
             "payment_label")


def valid_pass_events(changes: DataFrame) -> DataFrame:
    """Decision events with a known status, one per ``seq``."""
    return changes.where(F.col("status").isin(*PASS_STATUSES)).distinct()


def latest_pass_events(changes: DataFrame) -> DataFrame:
    """Per pass: the newest valid event by (changed_at, seq) and the count of distinct valid events."""
    v = valid_pass_events(changes)
    g = v.groupBy("pass_id").agg(F.max(F.struct("changed_at", "seq", "status")).alias("_e"),
                                 F.count(F.lit(1)).alias("events"))
    return g.select("pass_id", F.col("_e.status").alias("status"), F.col("_e.changed_at").alias("changed_at"),
                    "events")


def apply_pass_changes(passes: DataFrame, changes: DataFrame) -> DataFrame:
    """The pass register after its decision events: newest valid event sets status and update time."""
    latest = latest_pass_events(changes).select("pass_id", F.col("status").alias("_st"),
                                                F.col("changed_at").alias("_at"))
    j = passes.join(latest, "pass_id", "left")
    return j.withColumns({"status": F.coalesce("_st", "status"),
                          "updated_at": F.when(F.col("_st").isNotNull(), F.col("_at")).otherwise(F.col("updated_at"))}
                         ).drop("_st", "_at")


def pass_expiry(passes: DataFrame, as_of) -> DataFrame:
    """Per pass type and route: passes marked active, and those whose validity ended before ``as_of``.

    ``as_of`` is a date (or date Column).  Lapsed passes that renew
    automatically are counted separately, since renewal should have extended
    them.
    """
    day = as_of if isinstance(as_of, F.Column) else F.lit(as_of).cast("date")
    a = passes.where(F.col("status") == "active")
    lapsed = F.coalesce(F.col("valid_until") < day, F.lit(False))
    return a.groupBy("pass_type", "route").agg(
        F.count(F.lit(1)).alias("active"), F.count_if(lapsed).alias("lapsed"),
        F.count_if(lapsed & F.coalesce(F.col("auto_renewal"), F.lit(False))).alias("lapsed_auto_renewal"))


RENEWAL_NOTICE_DAYS = 3


def renewals(passes: DataFrame, as_of) -> DataFrame:
    """Active passes that renew or expire on ``as_of``: ``id, pass_id, action``, the new status and validity, and the charge.

    A pass with automatic renewal renews from three days before its last day
    on; one whose last day has passed expires, whatever it asked for.
    """
    day = F.lit(as_of).cast("date")
    renew = F.coalesce(F.col("auto_renewal"), F.lit(False)) & F.col("valid_until").between(day, F.date_add(day, RENEWAL_NOTICE_DAYS))
    action = F.when(F.col("status") == "active", F.when(renew, F.lit("renew")).when(F.col("valid_until") < day, F.lit("expire")))
    prices = F.create_map(*[x for k, v in PASS_PRICES.items() for x in (F.lit(k), F.lit(v))])
    price = F.coalesce(F.try_element_at(prices, F.col("pass_type")), F.lit(PASS_PRICES["daily"]))
    renewed = F.col("action") == "renew"
    return passes.withColumn("action", action).where(F.col("action").isNotNull()).select(
        "id", "pass_id", "action", F.when(renewed, F.lit("active")).otherwise(F.lit("expired")).alias("status"),
        F.when(renewed, F.date_add("valid_until", VALID_DAYS)).otherwise(F.col("valid_until")).alias("valid_until"),
        F.when(renewed, price).otherwise(F.lit(0)).cast("decimal(10,2)").alias("charge"))


def apply_renewals(passes: DataFrame, changed: DataFrame) -> DataFrame:
    """The pass register after :func:`renewals`."""
    new = changed.select("id", F.col("status").alias("_status"), F.col("valid_until").alias("_until"))
    return passes.join(new, "id", "left").withColumns(
        {"status": F.coalesce("_status", "status"), "valid_until": F.coalesce("_until", "valid_until")}).drop("_status", "_until")
