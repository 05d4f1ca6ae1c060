FROM ${logged_scans}
