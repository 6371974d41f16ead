"""The most frequent offences in each city."""

from pyspark.sql import DataFrame

from blotter.functions.text import normalise_offence_name
from blotter.operators.counts import sum_by_group, count_incidents, global_aggregate
from blotter.operators.ranking import top_per_group
from blotter.sources.scratch import materialize


def top_offences_by_city(incidents: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each city's most common offences, with their ``share`` of its incidents.

    ``concentration`` is that share divided by the offence's share of all incidents, so values
    above 1 mark offences that are more common in the city than elsewhere.
    """
    name_counts = count_incidents(
        incidents.filter("trim(crime_name1) <> ''"), "city", "crime_name1"
    )
    normalised = name_counts.withColumn("offence", normalise_offence_name())
    counts = materialize(sum_by_group(normalised, ["city", "offence"], "incidents"))
    city_totals = sum_by_group(counts, ["city"], "incidents").withColumnRenamed(
        "incidents", "in_city"
    )
    offence_totals = sum_by_group(counts, ["offence"], "incidents").withColumnRenamed(
        "incidents", "anywhere"
    )
    return (
        top_per_group(counts, ["city"], "incidents DESC, offence", top_n)
        .join(city_totals, "city")
        .join(offence_totals, "offence")
        .withColumn("total", global_aggregate(counts, "sum(incidents)"))
        .selectExpr(
            "city",
            "rank",
            "offence",
            "incidents",
            "incidents / in_city AS share",
            "(incidents / in_city) / (anywhere / total) AS concentration",
        )
    )
