"""Query plans composed from DataFrame operations: bookings, hotels, reports, jobs."""
