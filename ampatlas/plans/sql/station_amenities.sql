SELECT id_charging_station AS station_id, max(parking_type) FILTER (parking_type <> 'NaN') AS parking_type,
       list_contains(list(facility), 'PARKING_LOT')::INTEGER AS has_parking_lot,
       list_contains(list(facility), 'SUPERMARKET')::INTEGER AS has_supermarket,
       list_contains(list(facility), 'FUEL_STATION')::INTEGER AS has_fuel_station,
       list_contains(list(facility), 'RESTAURANT')::INTEGER AS has_restaurant,
       list_contains(list(facility), 'HOTEL')::INTEGER AS has_hotel,
       list_contains(list(facility), 'CAFE')::INTEGER AS has_cafe,
       list_contains(list(facility), 'NATURE')::INTEGER AS has_nature,
       list_contains(list(facility), 'MALL')::INTEGER AS has_mall,
       list_contains(list(facility), 'BUS_STOP')::INTEGER AS has_bus_stop,
       list_contains(list(facility), 'SPORT')::INTEGER AS has_sport,
       list_contains(list(facility), 'RECREATION_AREA')::INTEGER AS has_recreation_area,
       list_contains(list(facility), 'TRAIN_STATION')::INTEGER AS has_train_station,
       list_contains(list(facility), 'BIKE_SHARING')::INTEGER AS has_bike_sharing,
       list_contains(list(facility), 'CARPOOL_PARKING')::INTEGER AS has_carpool_parking,
       list_contains(list(facility), 'WIFI')::INTEGER AS has_wifi,
       list_contains(list(facility), 'TAXI_STAND')::INTEGER AS has_taxi_stand,
       list_contains(list(facility), 'MUSEUM')::INTEGER AS has_museum,
       list_contains(list(facility), 'METRO_STATION')::INTEGER AS has_metro_station,
       list_contains(list(facility), 'TRAM_STOP')::INTEGER AS has_tram_stop
FROM asset_registry WHERE id_charging_station IS NOT NULL GROUP BY id_charging_station
