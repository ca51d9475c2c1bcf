"""Read a delivery: a folder containing the five CSV inputs for one refresh."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from aeromart import schemas
from aeromart.plans import cleaning
from aeromart.sources.csv_files import read_csv, read_csv_by_header
from aeromart.storage import files

INPUT_NAMES = ("airport", "country", "customer", "flight", "booking")

# Large inputs with text columns. Bookings have none, so their files are always splittable.
MULTILINE_INPUTS = ("customer", "flight")

_DECLARED_SCHEMAS = {
    "customer": schemas.CUSTOMER,
    "flight": schemas.FLIGHT,
    "booking": schemas.BOOKING,
}


def input_path(location: str, name: str) -> str:
    """Return the path of input ``name`` in a delivery, which may be a file or a folder."""
    return files.join_path(location, f"{name}.csv")


class Delivery:
    """Reads and cleans the inputs at ``location``.

    The three large inputs have declared schemas, which avoids a schema inference pass. The airport
    and country files come from external sources and may gain columns, so they are read by header.

    Those two small files always support multiline values. Customer and flight files support them
    only if listed in ``multiline``, which costs an extra pass to find record boundaries; otherwise
    a multiline value fails the load. Large files are read in parallel in both cases.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        *,
        multiline: Collection[str] = (),
        bands: cleaning.FareBands = cleaning.FARE_BANDS,
    ):
        if not location:
            raise ValueError("the location of the delivered files is required")
        if set(multiline) - set(MULTILINE_INPUTS):
            raise ValueError(
                f"multiline may name only {' and '.join(MULTILINE_INPUTS)}"
            )
        self.spark = spark
        self.location = str(location)
        self.multiline = frozenset(multiline)
        self.bands = bands

    def path(self, name: str) -> str:
        """Return the file or folder path of an input."""
        return input_path(self.location, name)

    def require(self, *names: str) -> None:
        """Raise ``FileNotFoundError`` if any of the named inputs is missing."""
        missing = [
            self.path(n) for n in names if not files.exists(self.spark, self.path(n))
        ]
        if missing:
            raise FileNotFoundError(f"not delivered: {', '.join(missing)}")

    def raw(self, name: str) -> DataFrame:
        """Read an input without cleaning it."""
        self.require(name)
        if name not in _DECLARED_SCHEMAS:
            return read_csv_by_header(self.spark, self.path(name), multiline=True)
        multiline = name in self.multiline
        return read_csv(
            self.spark, self.path(name), _DECLARED_SCHEMAS[name], multiline=multiline
        )

    def clean(self, name: str) -> DataFrame:
        """Read an input and apply its cleaning rules."""
        cleaners = {
            "airport": cleaning.clean_airports,
            "country": cleaning.clean_countries,
            "customer": cleaning.clean_customers,
            "booking": cleaning.clean_bookings,
            "flight": lambda raw: cleaning.clean_flights(raw, self.bands),
        }
        return cleaners[name](self.raw(name))
