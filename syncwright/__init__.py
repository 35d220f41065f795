"""syncwright: record-feed synchronisation and catalog audits as Spark jobs.

The library turns landed record feeds (flattened rows or raw JSON API responses)
into updates of a record store, with the exact validation, de-duplication and
reject reporting of a lenient sync and a strict update, and audits the database
contract (table type, procedure, parameter) over catalog snapshots of many
databases. Every job is a DataFrame-to-DataFrame function; only sinks run actions.

Subpackages:
    functions  -- Column expressions (trimming, JavaScript-style number and date
                  parsing, UTF-16 lengths, message text).
    sources    -- readers with declared schemas, payload decoding, snapshot sinks.
    operators  -- the building blocks: validation, ranking, updates, paging,
                  catalog rendering, payload classification, feed analytics.
    plans      -- composed jobs and the query entry points over a table folder.
    streaming  -- Structured Streaming versions of the payload and feed jobs.
"""

__version__ = "0.1.0"
