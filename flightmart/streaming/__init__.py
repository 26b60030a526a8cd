"""Structured Streaming jobs that keep warehouse tables up to date as files arrive.

These jobs accept arbitrarily late data, so none uses an event-time watermark. State that grows with the number of legs
is kept in warehouse tables rather than the state store, so each micro-batch reads only the state it affects.
"""
