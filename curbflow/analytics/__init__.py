"""Reports on demand, surge, revenue, routes and dispatching bases."""
