"""Who the customers are and how they buy.

The customer dimension gets a new member whenever an attribute changes, so one buyer may have many members.
These functions find the persons behind the members, and follow persons instead of members.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.cleaning import amount
from salesmart.functions.money import money_sum
from salesmart.operators.components import connected_components
from salesmart.operators.keys import number_rows
from salesmart.session import stored

#: Members that agree in all columns of one of these, none of them blank, are the same person.
SAME_PERSON = [["email"], ["first_name", "last_name", "country", "postal_code"]]

SCORES = 5


def comparable(text: Column) -> Column:
    """Text without regard to case and to the amount of white space."""
    return F.lower(F.trim(F.regexp_replace(text, r"(?U)\s+", " ")))


def resolve_customers(customers: DataFrame) -> DataFrame:
    """``person_id`` of every customer member: the smallest customer_id that links lead to, over any number of links.

    Each member links to the first member with the same values, so a value shared by n members gives n - 1 links.
    """
    columns = sorted({column for columns in SAME_PERSON for column in columns})
    members = customers.select("customer_id", *[comparable(F.col(column)).alias(column) for column in columns])
    links = []
    for same in SAME_PERSON:
        filled = members.select("customer_id", *same).where(reduce(and_, [F.col(column) != "" for column in same]))
        first = filled.groupBy(*same).agg(F.min("customer_id").alias("b"))
        links.append(filled.join(first, same).select(F.col("customer_id").alias("a"), "b"))
    persons = connected_components(reduce(DataFrame.union, links))
    found = customers.select("customer_id").join(persons, F.col("customer_id") == F.col("id"), "left")
    return found.select("customer_id", F.coalesce("component", "customer_id").alias("person_id"))


def customer_retention(facts: DataFrame, persons: DataFrame) -> DataFrame:
    """How many persons of each month's new buyers bought again in each later month.

    Facts shrink to one row per person and month before persons are followed over time.
    """
    months = facts.where(F.col("date").isNotNull()).select("customer_id", F.trunc("date", "month").alias("month")).distinct()
    active = months.join(persons, "customer_id").select("person_id", "month").distinct()
    first = F.min("month").over(Window.partitionBy("person_id"))
    followed = active.select("month", first.alias("cohort_month"))
    since = F.months_between("month", "cohort_month").cast("int")
    counts = followed.groupBy("cohort_month", since.alias("months_since")).agg(F.count(F.lit(1)).alias("active_persons"))
    new = F.max(F.when(F.col("months_since") == 0, F.col("active_persons"))).over(Window.partitionBy("cohort_month"))
    return counts.select("cohort_month", "months_since", new.alias("cohort_size"), "active_persons").withColumn(
        "retention", F.col("active_persons") / F.col("cohort_size")
    )


def time_to_next_purchase(facts: DataFrame, persons: DataFrame) -> DataFrame:
    """How many visits were followed by the next one after exactly so many days, and the share that still wasn't.

    A visit is a day on which a person bought. The last visit of each person counts as watched until the latest sale:
    that is known of it, and leaving it out would make customers seem to come back sooner (Kaplan and Meier, 1958).
    Visits shrink to one row per number of days before these are put in order.
    """
    days = facts.where(F.col("date").isNotNull()).select("customer_id", "date").distinct()
    visits = days.join(persons, "customer_id").select("person_id", "date").distinct()
    latest = days.agg(F.max("date")).first()[0]
    following = F.lead("date").over(Window.partitionBy("person_id").orderBy("date"))
    watched = visits.select("date", following.alias("next")).select(
        F.date_diff(F.coalesce("next", F.lit(latest)), "date").alias("days"), F.col("next").isNotNull().alias("back")
    )
    ended = watched.groupBy("days").agg(F.count(F.lit(1)).alias("ended"), F.count_if("back").alias("returned"))
    longer = Window.orderBy(F.desc("days"))
    counted = ended.select("days", F.sum("ended").over(longer).alias("at_risk"), "returned").where("returned > 0")
    still_away = F.product(1 - F.col("returned") / F.col("at_risk")).over(Window.orderBy("days"))
    return counted.select("days", "at_risk", "returned", still_away.alias("still_away"))


def relative_score(people: DataFrame, measure: str) -> Column:
    """1 to 5 by the share of persons with a lower value: 1 plus the whole part of 5 times that share.

    A value scores above k if more than k fifths of the persons' values, in order, end below it. So the four values
    at those places decide every score. NULL is below all values.
    """
    placed = number_rows(people.select("person_id", measure), [measure, "person_id"], "place")
    places = [-(-k * placed.rows // SCORES) for k in range(1, SCORES)]
    at = {row["place"]: row[measure] for row in placed.df.where(F.col("place").isin(places)).select("place", measure).collect()}
    value, score = F.col(measure), F.lit(1)
    for place in places if at else []:
        above = value.isNotNull() if at[place] is None else F.coalesce(value > F.lit(at[place]), F.lit(False))
        score = score + above.cast("int")
    return score


def segment_customers(facts: DataFrame, persons: DataFrame) -> DataFrame:
    """Last sale, orders and spending of every person, each scored from 1 to 5 against all other persons."""
    members = facts.groupBy("customer_id").agg(
        F.max("date").alias("last_sale"),
        F.count(F.lit(1)).alias("orders_count"),
        F.sum(amount(F.col("quantity"), F.col("price"))).alias("total_spent"),
    )
    people = members.join(persons, "customer_id").groupBy("person_id").agg(
        F.max("last_sale").alias("last_sale"),
        F.sum("orders_count").alias("orders_count"),
        money_sum(F.col("total_spent")).alias("total_spent"),
    )
    people = stored(people, "customer-persons")
    return people.select(
        "*",
        relative_score(people, "last_sale").alias("recency_score"),
        relative_score(people, "orders_count").alias("frequency_score"),
        relative_score(people, "total_spent").alias("money_score"),
    )
