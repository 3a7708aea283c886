from tempora.streaming.upserts import read_intervals, read_output, stream_profile_intervals, stream_status_changes

__all__ = ["read_intervals", "read_output", "stream_profile_intervals", "stream_status_changes"]
