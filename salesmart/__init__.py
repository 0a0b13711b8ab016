"""Cinema sales star schema on Spark.

The library turns the eight operational tables of a cinema ticketing
database (ticket, showtime, movie, room, cinema, invoice, product,
productusage) into a sales star schema: a date, movie, cinema and product
dimension and a sales revenue fact. Everything is a lazy DataFrame plan;
I/O happens only in :mod:`salesmart.sources` and :mod:`salesmart.sinks`.

Subpackages:

* ``functions``  column expressions (date keys, calendar parts, strict casts)
* ``operators``  table builders, join steps, data checks and reports
* ``sources``    reading and landing the operational tables
* ``sinks``      typed, all-or-nothing appends to the warehouse
* ``plans``      whole jobs: star schema, warehouse refresh, incremental loads
* ``streaming``  Structured Streaming versions of the fact and date dimension

``salesmart.cli`` runs the warehouse jobs from the command line.
"""

SOURCE_TABLES = (
    "ticket",
    "showtime",
    "movie",
    "room",
    "cinema",
    "invoice",
    "product",
    "productusage",
)
