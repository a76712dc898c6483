"""Row-level and model operators over the ping store and the timetable."""
