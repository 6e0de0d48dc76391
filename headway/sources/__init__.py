"""Reading the timetable feed and the arrivals table, validating and
de-duplicating the dimension feeds, and parsing and resolving stop times."""
