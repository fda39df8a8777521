"""Per-account summaries of subscriptions, tickets and matched concerts.

Facts are always reduced to one row per account before they are joined to
the labelled accounts.  All measures are built-in aggregates, so Spark runs
them as a partial (map-side) aggregation followed by one shuffle on the
account id; a single very active account therefore costs no more shuffle
volume than any other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.columns import (
    clean_zip,
    first_present,
    match_flag,
    parse_number,
    positive_flag,
    presence_flag,
    safe_ratio,
    season_start_year,
    yes_flag,
)
from encore.session import broadcast_if_small

# Ticket seasons starting in this year or later are the label season and
# after; they are excluded from ticket history.
DEFAULT_CUTOFF = 2014

# Counts the distinct values of a column: exactly, by a set or by a sketch.
Distinct = Callable[[str], Column]

CATALOG_KEYS = ("season", "set_no", "location")
CATALOG_TEXTS = ("concert_name", "who", "what")

TICKET_MEASURES = (
    "total_ticket_orders",
    "total_seats_ticket",
    "avg_seats_per_order",
    "ticket_season_count",
    "locations_visited",
    "sets_attended",
    "last_ticket_season",
    "max_price_level",
    "any_multiple_tickets",
    "share_multiple_tickets",
)

CONCERT_MEASURES = (
    "known_concert_orders",
    "unique_concert_names",
    "unique_performers",
    "unique_programs",
    "share_known_concerts",
    "has_concert_metadata",
)

SUBSCRIPTION_MEASURES = ("total_seats", "num_seasons", "last_season")


def subscription_summary(subscriptions: DataFrame, key: str = "account_id") -> DataFrame:
    """Seats, distinct seasons and latest season per account, over all seasons.

    Rows with a null account are left out.  ``total_seats`` is 0 (not null)
    when every seat count of the account is null, so "has a subscription row"
    can be read from it after the join.

    The rows are first reduced to one per (account, season), a hash
    aggregation that combines map-side; the distinct count and the text
    maximum then run over those few rows, without an expand step.
    """
    per_season = (
        subscriptions.where(F.col(key).isNotNull())
        .groupBy(key, "season")
        .agg(F.sum("no_seats").alias("_seats"))
    )
    return per_season.groupBy(key).agg(*_subscription_aggregates())


def _subscription_aggregates() -> list[Column]:
    """The measures over an account's rows per season."""
    return [
        F.coalesce(F.sum("_seats"), F.lit(0)).cast("bigint").alias("total_seats"),
        F.count("season").alias("num_seasons"),
        F.max("season").alias("last_season"),
    ]


def ticket_fields(tickets: DataFrame, cutoff: int = DEFAULT_CUTOFF) -> DataFrame:
    """Add the derived ticket fields: start year, price number, multiple flag
    and whether the row is kept by the season cutoff."""
    year = season_start_year("season")
    return tickets.select(
        "*",
        year.alias("season_start_year"),
        parse_number("price_level").alias("price_level_number"),
        yes_flag("multiple_tickets").alias("is_multiple_ticket"),
        (year.isNull() | (year < F.lit(cutoff))).alias("before_cutoff"),
    )


def before_cutoff(year: Column | str, cutoff: int = DEFAULT_CUTOFF) -> Column:
    """Kept by the cutoff: start year unknown, or below ``cutoff``."""
    year = F.col(year) if isinstance(year, str) else year
    return year.isNull() | (year < F.lit(cutoff))


def tickets_before_cutoff(tickets: DataFrame, cutoff: int = DEFAULT_CUTOFF) -> DataFrame:
    """Ticket rows whose season starts before ``cutoff`` or is unknown.

    Unknown seasons ('TBD', null) are kept on purpose: they cannot be shown
    to be in the label season.
    """
    return tickets.where(before_cutoff(season_start_year("season"), cutoff))


def _ticket_rows(tickets: DataFrame, cutoff: int, key: str) -> DataFrame:
    year = season_start_year("season")
    return tickets.where(F.col(key).isNotNull() & before_cutoff(year, cutoff)).select(
        key,
        "no_seats",
        "season",
        "location",
        "set_no",
        year.alias("season_start_year"),
        parse_number("price_level").alias("price_level_number"),
        yes_flag("multiple_tickets").alias("is_multiple_ticket"),
    )


def set_size(col: str) -> Column:
    """How many distinct values, nulls left out, counted by a set.

    A set holds an account's seasons, venues or catalogued concerts, so it is
    bounded by what is on offer, not by the number of orders.  Sets of all
    columns are filled in one pass; ``count_distinct`` would copy every row
    once for each column.
    """
    return F.size(F.collect_set(col)).cast("bigint")


def sketch_size(col: str) -> Column:
    """Approximate distinct count (standard error 0.8%) from a sketch that is
    as small as the few values it has seen."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, 14))


def ticket_measures(distinct: Distinct = set_size, once: Column | None = None) -> list[Column]:
    """The ten ticket-history aggregates over rows carrying ticket fields.

    ``distinct`` counts the distinct values of a column.  ``once`` marks the
    rows to count when a ticket may appear on several rows (after a fan-out
    join): counts and sums only add marked rows, while distinct counts and
    maxima are not changed by repeats.
    """

    def counted(c: Column) -> Column:
        return c if once is None else F.when(once, c)

    return [
        F.count(counted(F.lit(1))).alias("total_ticket_orders"),
        F.coalesce(F.sum(counted(F.col("no_seats"))), F.lit(0)).cast("bigint").alias("total_seats_ticket"),
        F.avg(counted(F.col("no_seats"))).alias("avg_seats_per_order"),
        distinct("season").alias("ticket_season_count"),
        distinct("location").alias("locations_visited"),
        distinct("set_no").alias("sets_attended"),
        F.max("season_start_year").alias("last_ticket_season"),
        F.max("price_level_number").alias("max_price_level"),
        F.max("is_multiple_ticket").alias("any_multiple_tickets"),
        F.avg(counted(F.col("is_multiple_ticket"))).alias("share_multiple_tickets"),
    ]


def ticket_summary(
    tickets: DataFrame,
    cutoff: int = DEFAULT_CUTOFF,
    key: str = "account_id",
    distinct: Distinct = set_size,
) -> DataFrame:
    """Ten ticket-history measures per account over rows kept by the cutoff.

    Null accounts are left out; repeated rows count each time.  One
    aggregation: rows are combined map-side per account before the shuffle.
    """
    rows = _ticket_rows(tickets, cutoff, key)
    return rows.groupBy(key).agg(*ticket_measures(distinct))


def _kept_by(cutoffs: Iterable[int], year: Column) -> Column:
    """The cutoffs that keep a row of that start year."""
    return F.filter(F.array(*[F.lit(c) for c in sorted(cutoffs)]), lambda c: year.isNull() | (year < c))


def _measures_by_cutoff(rows: DataFrame, cutoffs: Iterable[int], key: str, once: Column | None, texts: tuple[str, ...] = ()) -> DataFrame:
    """The ticket measures of ``rows`` as of each cutoff, from one aggregation.

    The rows are reduced to one per account and start year, with sums, maxima
    and the sets of distinct values.  A cutoff keeps whole years, so only these
    few rows are copied to the cutoffs that keep them and put together there.
    ``texts`` are counted too: the rows where the first is known, as ``_known``,
    and the distinct values of each.
    """
    counted = (lambda c: c) if once is None else (lambda c: F.when(once, c))
    values = ("season", "location", "set_no", *texts)
    by_year = rows.groupBy(key, "season_start_year").agg(
        F.count(counted(F.lit(1))).alias("_rows"),
        F.sum(counted(F.col("no_seats"))).alias("_seats"),
        F.count(counted(F.col("no_seats"))).alias("_seat_rows"),
        F.max("price_level_number").alias("_price"),
        F.max("is_multiple_ticket").alias("_multiple"),
        F.sum(counted(F.col("is_multiple_ticket"))).alias("_multiple_rows"),
        F.count(F.lit(1)).alias("_joined"),
        *[F.count(c).alias("_known") for c in texts[:1]],
        *[F.collect_set(c).alias(f"_{c}") for c in values],
    )
    several = lambda c: F.size(F.array_distinct(F.flatten(F.collect_list(f"_{c}")))).cast("bigint")
    # Dealt by account before they are copied, so that no copy is shuffled.
    return (
        by_year.repartition(key)
        .withColumn("cutoff", F.explode(_kept_by(cutoffs, F.col("season_start_year"))))
        .groupBy("cutoff", key)
        .agg(
            F.sum("_rows").alias("total_ticket_orders"),
            F.coalesce(F.sum("_seats"), F.lit(0)).cast("bigint").alias("total_seats_ticket"),
            F.try_divide(F.sum("_seats").cast("double"), F.sum("_seat_rows")).alias("avg_seats_per_order"),
            several("season").alias("ticket_season_count"),
            several("location").alias("locations_visited"),
            several("set_no").alias("sets_attended"),
            F.max("season_start_year").alias("last_ticket_season"),
            F.max("_price").alias("max_price_level"),
            F.max("_multiple").alias("any_multiple_tickets"),
            (F.sum("_multiple_rows") / F.sum("_rows")).alias("share_multiple_tickets"),
            F.sum("_joined").alias("_joined_rows"),
            *[F.sum("_known").alias("_known") for _ in texts[:1]],
            *[several(c).alias(f"_{c}") for c in texts],
        )
    )


def ticket_summary_by_cutoff(
    tickets: DataFrame,
    cutoffs=(2010, 2011, 2012, 2013, 2014),
    key: str = "account_id",
) -> DataFrame:
    """The ten ticket measures as of each cutoff, one row per (cutoff, account)
    that has a kept row at that cutoff.  The tickets are read once."""
    return _measures_by_cutoff(_ticket_rows(tickets, max(cutoffs), key), cutoffs, key, None).select("cutoff", key, *TICKET_MEASURES)


def subscription_summary_by_cutoff(subscriptions: DataFrame, cutoffs: Iterable[int], key: str = "account_id") -> DataFrame:
    """:func:`subscription_summary` over the seasons before each cutoff and
    those of unknown year, with a column ``cutoff``, from one reading."""
    per_season = subscriptions.where(F.col(key).isNotNull()).groupBy(key, "season").agg(F.sum("no_seats").alias("_seats"))
    return (
        per_season.repartition(key)
        .withColumn("cutoff", F.explode(_kept_by(cutoffs, season_start_year("season"))))
        .groupBy("cutoff", key)
        .agg(*_subscription_aggregates())
    )


def _catalog(concerts: DataFrame, mark_primary: bool = False, numbered: bool = False) -> DataFrame:
    """Catalogue rows reduced to the lookup key and the three measured texts,
    plus a marker that tells a real match from a miss.  With
    ``mark_primary``, ``_primary`` is true on exactly one catalogue row per
    key (a window over the small catalogue only).  With ``numbered``, a number
    stands for each text: that of the first row which holds it."""
    texts = list(CATALOG_TEXTS)
    if numbered:
        concerts = concerts.withColumn("_row", F.monotonically_increasing_id())
        texts = [F.when(F.col(c).isNotNull(), F.min("_row").over(Window.partitionBy(c))).alias(c) for c in CATALOG_TEXTS]
    cols = [*[F.col(k).alias(f"_cat_{k}") for k in CATALOG_KEYS], *texts, F.lit(True).alias("_catalogued")]
    if mark_primary:
        per_key = Window.partitionBy(*CATALOG_KEYS).orderBy(*CATALOG_TEXTS)
        cols.append((F.row_number().over(per_key) == 1).alias("_primary"))
    return concerts.select(*cols)


def join_catalog(
    tickets: DataFrame,
    concerts: DataFrame,
    keep_marker: bool = False,
    mark_primary: bool = False,
    numbered: bool = False,
) -> DataFrame:
    """Left join tickets to the concert catalogue on (season, set_no, location).

    Two nulls match (null-safe equality) and a key with several catalogue
    rows fans the ticket out.  The catalogue is broadcast when its size is
    proven small, so the ticket side is never shuffled for the join.
    With ``mark_primary``, ``_primary`` is true on exactly one output row per
    input row (the unmatched row, or one of the matches).  With ``numbered``,
    numbers stand for the catalogue's texts: enough to count distinct ones, and
    far less to shuffle.  They hold for this join only.
    """
    cat = broadcast_if_small(_catalog(concerts, mark_primary, numbered), bounded_by=concerts)
    cond = [F.col(k).eqNullSafe(F.col(f"_cat_{k}")) for k in CATALOG_KEYS]
    joined = tickets.join(cat, cond, "left").drop(*[f"_cat_{k}" for k in CATALOG_KEYS])
    if mark_primary:
        joined = joined.withColumn("_primary", F.coalesce(F.col("_primary"), F.lit(True)))
    return joined if keep_marker else joined.drop("_catalogued")


def ticket_concert_join(tickets: DataFrame, concerts: DataFrame, cutoff: int = DEFAULT_CUTOFF) -> DataFrame:
    """Pre-cutoff tickets (null accounts included) with the matched
    concert_name, who and what."""
    return join_catalog(tickets_before_cutoff(tickets, cutoff), concerts)


def concert_summary(
    tickets: DataFrame,
    concerts: DataFrame,
    cutoff: int = DEFAULT_CUTOFF,
    key: str = "account_id",
    distinct: Distinct = set_size,
) -> DataFrame:
    """Per account: how many joined ticket rows name a catalogued concert, how
    many distinct concerts, performers and programmes, and the known share.

    The denominator of the share is the number of joined rows, so a ticket
    matching two catalogue rows counts twice.  A stream keeps the texts, since
    its state outlives the catalogue that it was built with.
    """
    kept = tickets_before_cutoff(tickets.where(F.col(key).isNotNull()), cutoff).select(key, *CATALOG_KEYS)
    joined = join_catalog(kept, concerts, numbered=not tickets.isStreaming)
    return joined.groupBy(key).agg(*_concert_aggregates(distinct)).select(key, *_concert_columns())


def _concert_aggregates(distinct: Distinct) -> list[Column]:
    return [
        F.count(F.lit(1)).alias("_joined_rows"),
        F.count("concert_name").alias("known_concert_orders"),
        distinct("concert_name").alias("unique_concert_names"),
        distinct("who").alias("unique_performers"),
        distinct("what").alias("unique_programs"),
    ]


def _concert_columns() -> list[Column]:
    return [
        F.col("known_concert_orders"),
        F.col("unique_concert_names"),
        F.col("unique_performers"),
        F.col("unique_programs"),
        safe_ratio("known_concert_orders", "_joined_rows").alias("share_known_concerts"),
        positive_flag("known_concert_orders").alias("has_concert_metadata"),
    ]


def ticket_history(
    tickets: DataFrame,
    concerts: DataFrame,
    cutoff: int = DEFAULT_CUTOFF,
    key: str = "account_id",
    distinct: Distinct = set_size,
) -> DataFrame:
    """The ten ticket measures and the six concert measures per account, from
    one scan and one aggregation of the tickets.

    Each kept ticket is matched to the catalogue once.  A ticket that matches
    several catalogue rows fans out; the concert measures count every joined
    row, while the ticket counts and sums only count the one row marked
    primary, so they equal :func:`ticket_summary`.  Distinct counts and
    maxima are not changed by repeated rows.
    """
    rows = _ticket_rows(tickets, cutoff, key)
    joined = join_catalog(rows, concerts, mark_primary=True, numbered=not tickets.isStreaming)
    history = joined.groupBy(key).agg(*ticket_measures(distinct, F.col("_primary")), *_concert_aggregates(distinct))
    return history.select(key, *TICKET_MEASURES, *_concert_columns())


def ticket_history_by_cutoff(tickets: DataFrame, concerts: DataFrame, cutoffs: Iterable[int], key: str = "account_id") -> DataFrame:
    """:func:`ticket_history` as of each cutoff, with a column ``cutoff``, from
    one reading of the tickets."""
    joined = join_catalog(_ticket_rows(tickets, max(cutoffs), key), concerts, mark_primary=True, numbered=True)
    found = _measures_by_cutoff(joined, cutoffs, key, F.col("_primary"), CATALOG_TEXTS)
    renamed = found.withColumnsRenamed(
        {"_known": "known_concert_orders", "_concert_name": "unique_concert_names", "_who": "unique_performers", "_what": "unique_programs"}
    )
    return renamed.select("cutoff", key, *TICKET_MEASURES, *_concert_columns())


ZIP_ATTRIBUTES = (
    "zipcodetype",
    "city",
    "state",
    "locationtype",
    "lat",
    "lon",
    "location",
    "decommisioned",
    "taxreturnfiled",
    "estimatedpopulation",
    "totalwages",
)


def zip_dimension(zipcodes: DataFrame, order_col: str = "row_id") -> DataFrame:
    """One row per clean five-digit postal code: the first row in file order.

    Rows whose code has no five-digit run are dropped.  The first row is
    picked with ``min_by`` on the file position, an aggregate that combines
    map-side, so no sort or window over the whole table is needed.
    """
    attrs = [c for c in zipcodes.columns if c not in ("zipcode", order_col)]
    return (
        zipcodes.select(clean_zip("zipcode").alias("zip_clean"), order_col, *attrs)
        .where(F.col("zip_clean").isNotNull())
        .groupBy("zip_clean")
        .agg(F.min_by(F.struct(*attrs), F.col(order_col)).alias("_first"))
        .select("zip_clean", *[F.col(f"_first.{c}").alias(c) for c in attrs])
    )


def zip_fields(shipping: str = "shipping_zip_code", billing: str = "billing_zip_code") -> list[Column]:
    """Clean shipping, billing and primary codes with presence and match flags."""
    ship = clean_zip(shipping)
    bill = clean_zip(billing)
    return [
        ship.alias("shipping_zip_clean"),
        bill.alias("billing_zip_clean"),
        first_present(ship, bill).alias("primary_zip"),
        presence_flag(ship).alias("has_shipping_zip"),
        presence_flag(bill).alias("has_billing_zip"),
        match_flag(ship, bill).alias("shipping_matches_billing"),
    ]


def account_zip_fields(accounts: DataFrame) -> DataFrame:
    """Clean postal codes and flags for every accounts row."""
    return accounts.select("account_id", *zip_fields())
