"""Who comes, comes back and subscribes, from where, and what they like to hear."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.columns import season_start_year
from encore.session import broadcast_if_small, materialize


def subscriber_retention(subscriptions: DataFrame, key: str = "account_id") -> DataFrame:
    """Per season: subscribers who renewed, returned after a gap, joined for
    the first time, and those of the year before who lapsed.

    Rows without an account or a season year are left out.  ``renewal_rate`` is
    null when nobody subscribed the year before.
    """
    years = (
        subscriptions.select(key, season_start_year("season").alias("season_year")).dropna().distinct()
    )
    year = F.col("season_year")
    before = F.lag("season_year").over(Window.partitionBy(key).orderBy("season_year"))
    seasons = (
        years.withColumn("_before", before)
        .groupBy("season_year")
        .agg(
            F.count(F.lit(1)).alias("subscribers"),
            F.count_if(F.col("_before") == year - 1).alias("renewed"),
            F.count_if(F.col("_before") < year - 1).alias("returned"),
            F.count_if(F.col("_before").isNull()).alias("first_time"),
        )
    )
    previous = seasons.select((year + 1).alias("season_year"), F.col("subscribers").alias("_last_year"))
    return seasons.join(previous, "season_year", "left").select(
        "season_year",
        "subscribers",
        "renewed",
        "returned",
        "first_time",
        (F.coalesce("_last_year", F.lit(0)) - F.col("renewed")).alias("lapsed"),
        (F.col("renewed") / F.col("_last_year")).alias("renewal_rate"),
    )


def performers(who: str = "who") -> Column:
    """The names in a list of performers separated by semicolons."""
    return F.array_distinct(F.filter(F.transform(F.split(who, ";"), lambda name: F.trim(name)), lambda name: name != ""))


def performers_heard(attended: DataFrame, key: str = "account_id") -> DataFrame:
    """``names``: the performers that each account has heard, if any.

    ``attended`` has an account and ``who``, the performers of a concert
    separated by semicolons.
    """
    rows = attended.select(key, "who").dropna().distinct()
    return rows.select(key, F.explode(performers()).alias("name")).groupBy(key).agg(F.array_sort(F.collect_set("name")).alias("names"))


def performer_overlap(heard: DataFrame) -> DataFrame:
    """For every two performers with an account in common: the size of each
    audience, the accounts in both, and their share of the joint audience.

    ``heard`` is the result of :func:`performers_heard`.  Accounts with the same
    performers are counted together before pairs are formed, so a common taste
    costs as much as a rare one, and a set forms no pair that is not in the result.
    """
    tastes = heard.groupBy("names").agg(F.count(F.lit(1)).alias("accounts"))
    audiences = broadcast_if_small(
        tastes.select(F.explode("names").alias("name"), "accounts").groupBy("name").agg(F.sum("accounts").alias("audience"))
    )
    rest = F.slice("names", F.col("i") + 2, F.size("names") - F.col("i") - 1)
    pairs = (
        tastes.select("names", "accounts", F.posexplode("names").alias("i", "performer_a"))
        .select("performer_a", F.explode(rest).alias("performer_b"), "accounts")
        .groupBy("performer_a", "performer_b")
        .agg(F.sum("accounts").alias("shared"))
    )
    for side in ("a", "b"):
        pairs = pairs.join(
            audiences.select(F.col("name").alias(f"performer_{side}"), F.col("audience").alias(f"audience_{side}")),
            f"performer_{side}",
        )
    either = F.col("audience_a") + F.col("audience_b") - F.col("shared")
    return pairs.select(
        "performer_a", "performer_b", "audience_a", "audience_b", "shared", (F.col("shared") / either).alias("overlap")
    )


def box_office(tickets: DataFrame, key: str = "account_id") -> DataFrame:
    """Orders, seats, patrons and first-time patrons of every concert set, and in
    total for each venue, season and overall (``level``).

    A patron is new to a group that has an order from their first season.  The
    orders are first reduced to one row per patron and set; no distinct count
    runs over single orders.
    """
    year = season_start_year("season")
    group = ["season_year", "location", "set_no"]
    per_patron = (
        tickets.select(key, year.alias("season_year"), "location", "set_no", "no_seats")
        .groupBy(key, *group)
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("no_seats").alias("seats"))
        .withColumn("new", F.col("season_year") == F.min("season_year").over(Window.partitionBy(key)))
    )
    levels = per_patron.groupingSets([[key, *group[:n]] for n in range(4)], key, *group).agg(
        F.grouping_id().alias("_level"), F.sum("orders").alias("orders"), F.sum("seats").alias("seats"), F.max("new").alias("new")
    )
    # A set bit of the grouping id marks a column that the level doesn't group by.
    names = F.create_map(*[F.lit(x) for pair in {0b000: "set", 0b001: "venue", 0b011: "season", 0b111: "all"}.items() for x in pair])
    return levels.groupBy(names[F.col("_level")].alias("level"), *group).agg(
        F.sum("orders").alias("orders"),
        F.coalesce(F.sum("seats"), F.lit(0)).alias("seats"),
        F.count(key).alias("patrons"),
        F.count_if(F.col(key).isNotNull() & F.col("new")).alias("new_patrons"),
    )


def new_buyer_conversion(tickets: DataFrame, subscriptions: DataFrame, key: str = "account_id") -> DataFrame:
    """How many of each season's new ticket buyers subscribed later, by the
    marketing sources of their first season.

    Who had a subscription by then is not new.  A buyer with several sources
    counts under each, since the order within a season isn't known.
    """
    year = season_start_year("season")
    source = F.coalesce("marketing_source", F.lit("unknown"))
    buyers = (
        tickets.select(key, year.alias("year"), source.alias("source"))
        .dropna()
        .groupBy(key, "year")
        .agg(F.collect_set("source").alias("sources"))
        .groupBy(key)
        .agg(F.min("year").alias("season_year"), F.min_by("sources", "year").alias("sources"))
    )
    first = subscriptions.select(key, year.alias("year")).dropna().groupBy(key).agg(F.min("year").alias("subscribed_in"))
    waited = F.col("subscribed_in") - F.col("season_year")
    return (
        buyers.join(first, key, "left")
        .where(F.col("subscribed_in").isNull() | (waited > 0))
        .select("season_year", F.explode("sources").alias("marketing_source"), waited.alias("waited"))
        .groupBy("season_year", "marketing_source")
        .agg(F.count(F.lit(1)).alias("new_buyers"), F.count("waited").alias("subscribed"), F.avg("waited").alias("mean_years"))
        .select("season_year", "marketing_source", "new_buyers", "subscribed", (F.col("subscribed") / F.col("new_buyers")).alias("conversion_rate"), "mean_years")
    )


def concert_recommendations(heard: DataFrame, offered: DataFrame, count: int = 3, key: str = "account_id") -> DataFrame:
    """The ``count`` concerts of ``offered`` that best fit the performers whom an
    account has heard.

    ``heard`` is the result of :func:`performers_heard`; ``offered`` has
    ``concert_name`` and ``who``.  A concert's score is the mean overlap of all
    pairs of a performer heard and one on offer.  Each account's scores are summed
    up within its row, from a small table that all tasks share: its pairs of
    performers and concerts are never rows of their own.
    """
    heard = materialize(heard)
    overlap = materialize(performer_overlap(heard).select("performer_a", "performer_b", "overlap"))
    alike = overlap.unionByName(overlap.select(F.col("performer_b").alias("performer_a"), F.col("performer_a").alias("performer_b"), "overlap"))
    programme = offered.select("concert_name", F.explode(performers()).alias("performer_b")).dropna().distinct()
    size = Window.partitionBy("concert_name")
    programme = programme.withColumn("share", 1 / F.count(F.lit(1)).over(size))
    same = programme.select(F.col("performer_b").alias("performer_a"), "concert_name", F.lit(1.0).alias("overlap"), "share")
    # How well each concert fits those who know one performer only: a small table.
    fits = (
        alike.join(programme, "performer_b")
        .select("performer_a", "concert_name", "overlap", "share")
        .unionByName(same)
        .groupBy(F.col("performer_a").alias("name"), "concert_name")
        .agg(F.sum(F.col("overlap") * F.col("share")).alias("fit"))
    )
    fits = materialize(fits)
    # One row: the concerts in order of their names, and for each performer how
    # well every one of them fits.
    by_performer = (
        fits.select("name").distinct()
        .crossJoin(programme.select("concert_name").distinct())
        .join(fits, ["name", "concert_name"], "left")
        .groupBy("name")
        .agg(F.array_sort(F.collect_list(F.struct("concert_name", F.coalesce("fit", F.lit(0.0)).alias("fit")))).alias("row"))
    )
    table = by_performer.agg(
        F.first("row.concert_name").alias("concerts"), F.map_from_entries(F.collect_list(F.struct("name", "row.fit"))).alias("fits")
    )
    known = F.filter(F.transform("names", lambda name: F.try_element_at("fits", name)), lambda row: row.isNotNull())
    nothing = F.transform("concerts", lambda _: F.lit(0.0))
    total = F.aggregate(known, nothing, lambda sums, row: F.zip_with(sums, row, lambda a, b: a + b))
    score = lambda fit, concert: F.struct((-F.round(fit / F.size("names"), 9)).alias("below"), concert.alias("concert_name"))
    best = F.slice(F.array_sort(F.filter(F.zip_with(total, "concerts", score), lambda offer: offer["below"] < 0)), 1, count)
    offers = heard.join(F.broadcast(table)).select(key, F.posexplode(best).alias("place", "offer"))
    return offers.select(key, (F.col("place") + 1).alias("rank"), "offer.concert_name", (-F.col("offer.below")).alias("score"))


EARTH_RADIUS_KM = 6371.0


def mailing_areas(accounts: DataFrame, subscriptions: DataFrame, places: DataFrame, reach_km: float = 50.0, key: str = "account_id") -> DataFrame:
    """For every place the patrons, subscribers and people within ``reach_km``.

    ``accounts`` has an account's ``primary_zip`` codes, ``places`` one row per
    ``zip_clean`` with ``lat``, ``lon`` and ``estimatedpopulation``; places without
    a position are left out.  Places meet others in the same or a neighbouring
    cube of the sphere's space only.  Accounts with the same codes are counted
    together, and once for each place, however many of their codes are near it.
    """
    lat, lon = F.radians("lat"), F.radians("lon")
    position = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    located = places.where("lat is not null and lon is not null").select(
        "zip_clean", "estimatedpopulation", *[(EARTH_RADIUS_KM * c).alias(n) for n, c in position.items()]
    )
    cell = lambda n: F.floor(F.col(n) / reach_km)
    around = lambda n: F.explode(F.sequence(cell(n) - 1, cell(n) + 1)).alias(f"c{n}")
    here = located
    for n in position:
        here = here.select("*", around(n))
    there = located.select(F.col("zip_clean").alias("near"), "estimatedpopulation", *[F.col(n).alias(f"n{n}") for n in position], *[cell(n).alias(f"c{n}") for n in position])
    # A straight line through the sphere is shorter than the way along its surface.
    chord = 2 * EARTH_RADIUS_KM * F.sin(F.lit(reach_km / (2 * EARTH_RADIUS_KM)))
    apart = sum(((F.col(n) - F.col(f"n{n}")) ** 2 for n in position), F.lit(0.0))
    near = materialize(
        here.drop("estimatedpopulation").join(there, [f"c{n}" for n in position]).where(apart <= chord * chord).select("zip_clean", "near", "estimatedpopulation")
    )
    homes = accounts.select(key, F.col("primary_zip").alias("near")).dropna().groupBy(key).agg(F.array_sort(F.collect_set("near")).alias("codes"))
    subscribed = subscriptions.select(key).dropna().distinct().withColumn("subscribed", F.lit(1))
    groups = homes.join(subscribed, key, "left").groupBy("codes").agg(F.count(F.lit(1)).alias("patrons"), F.count("subscribed").alias("subscribers"))
    reached = (
        groups.select("*", F.explode("codes").alias("near"))
        .join(near.select("zip_clean", "near"), "near")
        .groupBy("zip_clean", "codes")
        .agg(F.first("patrons").alias("patrons"), F.first("subscribers").alias("subscribers"))
        .groupBy("zip_clean")
        .agg(F.sum("patrons").alias("patrons"), F.sum("subscribers").alias("subscribers"))
    )
    people = near.groupBy("zip_clean").agg(F.coalesce(F.sum("estimatedpopulation"), F.lit(0.0)).alias("population"))
    return people.join(reached, "zip_clean", "left").select(
        "zip_clean",
        F.coalesce("patrons", F.lit(0)).alias("patrons"),
        F.coalesce("subscribers", F.lit(0)).alias("subscribers"),
        "population",
        F.try_divide(1000.0 * F.coalesce("subscribers", F.lit(0)), F.col("population")).alias("subscribers_per_1000"),
    )
