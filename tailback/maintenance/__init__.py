"""Batch jobs that create, repair and backfill the data stores."""
