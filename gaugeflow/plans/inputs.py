"""Input tables of a data directory and the derived views that most queries build on."""

from pyspark.sql import DataFrame

from gaugeflow.operators.pages import parse_pages
from gaugeflow.operators.readings import (
    filter_calendar_years,
    get_current_years,
    station_record_summary,
)
from gaugeflow.operators.screening import classify_stations, filter_eligible_entries
from gaugeflow.sources.tables import InputTables


class Inputs(InputTables):
    def parsed(self, *kinds: str) -> DataFrame:
        return parse_pages(self.pages, *kinds)

    @property
    def years(self) -> DataFrame:
        return filter_calendar_years(get_current_years(self.readings))

    @property
    def records(self) -> DataFrame:
        return station_record_summary(get_current_years(self.readings))

    @property
    def classified(self) -> DataFrame:
        return classify_stations(self.stations, self.records, self.denied)

    @property
    def eligible(self) -> DataFrame:
        return filter_eligible_entries(self.stations, self.denied)
