SELECT * FROM station_demand
