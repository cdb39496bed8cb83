"""Write intermediate and final tables to shared storage."""
