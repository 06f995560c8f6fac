"""Jobs over data that keeps arriving.

``incremental``  batch arrivals: exactly-once log ingestion, sightings upsert
                 and dwell refresh of the affected subscriber-days
``streams``      Structured Streaming versions of ingestion and the running
                 metrics, with checkpointed state and idempotent sinks
"""
