"""The warehouse's jobs as DataFrame plans: staging, detail model, marts,
reports, checks and the scheduled refresh."""
