SELECT own.location, own.hour_start, own.avg_temp, count(*) AS neighbours,
       median(other.avg_temp) AS neighbour_median, own.avg_temp - neighbour_median AS difference
FROM hourly_means own
JOIN cities_in_reach reach ON reach.location = own.location AND reach.nearby <> own.location
JOIN hourly_means other ON other.location = reach.nearby AND other.hour_start = own.hour_start
GROUP BY own.location, own.hour_start, own.avg_temp
HAVING count(*) >= 2
