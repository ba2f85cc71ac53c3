"""The analyses: trips and ride-sharing, workforce, film and vehicle catalogues, price series."""
