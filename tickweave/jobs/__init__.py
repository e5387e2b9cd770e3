"""Built-in jobs that run on a folder of input tables.

Every job is a function ``(spark, data_dir) -> DataFrame``. Jobs that write data also take
an ``output`` folder, which defaults to a new folder under ``spark.checkpoint.dir``.

Job docstrings use the following terms:

- A *usable* trade has a symbol, an event time in the years 1970 to 9999, and a finite positive
  price and quantity. All market statistics and models use only these trades.
- *Trade order* sorts by event time, then trade id, then receipt id.
- A *current* point has the values of its latest write. It is *chartable* if it has a symbol and
  both values are finite and positive. All series analytics use only these points.
- A window is *final* once it ends at or before the watermark.
- Columns named ``*_ms`` are epoch milliseconds or durations. Hours and days are UTC.

Where a job has an exact result, the adjacent ``*_SQL`` constant is a reference query in plain
DuckDB SQL, not designed to scale. The tests compare each job's output with its reference query.
"""
