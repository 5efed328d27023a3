"""Department, employee and attendance reports: data quality, hours worked and reporting lines."""
