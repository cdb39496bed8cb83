SELECT * FROM station_pressure WHERE analysed
