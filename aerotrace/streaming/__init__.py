"""Structured Streaming jobs: feed relay, snapshot ingest, live flight state, streaming fact
load and the running aggregates fed by it.

Every job takes a streaming DataFrame and a checkpoint location and returns the started
``StreamingQuery``; a restart from the same checkpoint neither loses nor repeats output.
Sinks that must update rows in place (live state, facts) are written through
:class:`aerotrace.streaming.changelog.KeyedChangelog`.
"""
